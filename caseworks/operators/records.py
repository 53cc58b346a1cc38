"""Nested case records: notes, derived documents, the case detail and its
JSON export.

Children are aggregated per case first (a partial aggregate, so a busy case
sends one partial list per map task), then joined to the cases. Documents
are a pure function of the case id, so they are computed in place without
any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import id_list, is_open, sha256_prefix, sla_breached, ts_lit, utf8
from caseworks.plans.ordering import number_within
from caseworks.sources.schemas import CASE_COLUMNS

NOTE_STRUCT = "struct<id:bigint,author:string,body:string,created_at:timestamp>"
DOCUMENT_STRUCT = "struct<name:string,pages:int,status:string,checksum:string>"


def _document_fields(case_id: Column, position: Column) -> dict[str, Column]:
    kinds = F.array(*[F.lit(k) for k in policy.DOCUMENT_KINDS])
    slot = F.pmod(case_id + position, F.lit(len(policy.DOCUMENT_KINDS)))
    return {
        "name": F.concat(F.element_at(kinds, (slot + 1).cast("int")), F.lit(".pdf")),
        "pages": (F.lit(1) + F.pmod(case_id + position, F.lit(8))).cast("int"),
        "status": F.lit("Processed"),
        "checksum": sha256_prefix(utf8(F.concat(case_id.cast("string"), F.lit("-"), position.cast("string")))),
    }


def _positions(case_id: Column) -> Column:
    return F.sequence(F.lit(0), F.pmod(case_id, F.lit(len(policy.DOCUMENT_KINDS))).cast("int"))


def document_manifest(cases: DataFrame) -> DataFrame:
    """(case_id, position, name, pages, status, checksum): ``1 + id mod 4``
    processed documents per case, derived from the id alone."""
    exploded = cases.select(F.col("id").alias("case_id"), F.explode(_positions(F.col("id"))).alias("position"))
    fields = _document_fields(F.col("case_id"), F.col("position"))
    return exploded.select("case_id", "position", *[v.alias(k) for k, v in fields.items()])


def documents_column(case_id: Column) -> Column:
    """The case's documents as an array of structs, ordered by position."""
    return F.transform(
        _positions(case_id),
        lambda p: F.struct(*[v.alias(k) for k, v in _document_fields(case_id, p).items()]),
    )


def nested_notes(notes: DataFrame) -> DataFrame:
    """(case_id, notes): each case's notes oldest first, ties by note id."""
    packed = F.struct("created_at", "id", "author", "body")
    return notes.groupBy("case_id").agg(
        F.transform(
            F.sort_array(F.collect_list(packed)),
            lambda n: F.struct(n["id"].alias("id"), n["author"].alias("author"), n["body"].alias("body"), n["created_at"].alias("created_at")),
        ).alias("notes")
    )


def _with_notes(cases: DataFrame, notes: DataFrame) -> DataFrame:
    nested = nested_notes(notes).withColumnRenamed("case_id", "id")
    empty = F.array().cast(f"array<{NOTE_STRUCT}>")
    return cases.join(nested, "id", "left").withColumn("notes", F.coalesce(F.col("notes"), empty))


def case_with_notes(cases: DataFrame, notes: DataFrame) -> DataFrame:
    """(id, notes) for every case; ``[]`` when it has none."""
    return _with_notes(cases.select("id"), notes)


def note_timeline(notes: DataFrame, case_ids=None) -> DataFrame:
    """Notes as flat rows numbered oldest first within their case. Busy
    cases are split across tasks by the range-partitioned numbering."""
    picked = notes if case_ids is None else _pick(notes, "case_id", case_ids)
    numbered = number_within(picked, ["case_id"], ["created_at", "id"], "seq_in_case")
    return numbered.select("case_id", "seq_in_case", "id", "author", "body", "created_at")


def _pick(df: DataFrame, column: str, ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col(ids.columns[0]).alias(column)).distinct(), column, "left_semi")
    return df.where(F.col(column).isin(id_list(ids)))


def case_detail(cases: DataFrame, notes: DataFrame, ids=None, as_of=policy.AS_OF, documents=None) -> DataFrame:
    """Each picked case with its breach flag, notes and documents.

    Documents are derived from the id unless ``documents`` is given: a
    DataFrame of (case_id, position, name, pages, status, checksum) rows, or
    a function returning one. Documents are best-effort: when that source
    fails to load, every case keeps an empty list and ``documents_error``
    says why, while the case and its notes are still returned.
    """
    picked = cases if ids is None else _pick(cases, "id", ids)
    picked_notes = notes if ids is None else _pick(notes, "case_id", ids)
    detail = _with_notes(picked, picked_notes)
    columns = [*CASE_COLUMNS, sla_breached(F.col("status"), F.col("sla_due_date"), as_of).alias("sla_breached"), "notes"]
    if documents is None:
        return detail.select(*columns, documents_column(F.col("id")).alias("documents"))
    empty = F.array().cast(f"array<{DOCUMENT_STRUCT}>")
    try:
        source = documents() if callable(documents) else documents
        source.schema  # resolves the source now, so a missing one fails here
    except Exception as exc:  # the documents source is optional
        reason = str(exc)
        return detail.select(*columns, empty.alias("documents"), F.lit(reason).alias("documents_error"))
    nested = source.groupBy("case_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "name", "pages", "status", "checksum"))),
            lambda d: F.struct(d["name"].alias("name"), d["pages"].alias("pages"), d["status"].alias("status"), d["checksum"].alias("checksum")),
        ).alias("_docs")
    )
    joined = detail.join(nested.withColumnRenamed("case_id", "id"), "id", "left")
    return joined.select(
        *columns, F.coalesce(F.col("_docs"), empty).alias("documents"), F.lit(None).cast("string").alias("documents_error")
    )


ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def export_case_json(cases: DataFrame, notes: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """(id, json): each case record as one JSON object, NULL fields kept,
    times in ISO-8601 UTC with a ``Z`` suffix."""
    detail = case_detail(cases, notes, None, as_of)
    record = F.struct(
        *[F.col(c) for c in CASE_COLUMNS],
        F.col("sla_breached"),
        F.col("notes"),
        F.col("documents"),
    )
    options = {"ignoreNullFields": "false", "timestampFormat": ISO_UTC}
    return detail.select("id", F.to_json(record, options).alias("json"))


def stale_open_cases(cases: DataFrame, notes: DataFrame, as_of=policy.AS_OF, days: int = 30) -> DataFrame:
    """Open cases whose latest note at or before ``as_of`` is missing or
    older than ``days`` days, with whole idle days."""
    as_of_col = ts_lit(as_of)
    last = (
        notes.where(F.col("created_at") <= as_of_col)
        .groupBy("case_id")
        .agg(F.max("created_at").alias("last_note_at"))
        .withColumnRenamed("case_id", "id")
    )
    cutoff = F.timestamp_micros(F.unix_micros(as_of_col) - F.lit(days * 86_400_000_000))
    idle_from = F.coalesce(F.col("last_note_at"), F.col("created_at"))
    idle_days = F.floor((F.unix_micros(as_of_col) - F.unix_micros(idle_from)) / F.lit(86_400_000_000)).cast("long")
    return (
        cases.where(is_open(F.col("status")))
        .select("id", "assigned_officer", "created_at")
        .join(last, "id", "left")
        .where(F.col("last_note_at").isNull() | (F.col("last_note_at") < cutoff))
        .select("id", "assigned_officer", "last_note_at", idle_days.alias("idle_days"))
    )
