"""Data-quality rules of the case, note and request tables.

Parquet enforces no keys, uniqueness, NOT NULL or foreign keys, so these
operators check them: counts per rule, per-row problem lists, and clean or
quarantined copies of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import id_list, in_domain

REQUIRED_CASE_FIELDS = ("case_number", "citizen_name", "case_type", "status", "priority", "created_at", "updated_at")
REQUIRED_NOTE_FIELDS = ("case_id", "author", "body", "created_at")


def _any_null(fields) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.col(f).isNull()
    return cond


def _outside(column: str, domain) -> Column:
    """Set and not exactly in the domain (NULL is reported as a NULL field)."""
    return F.col(column).isNotNull() & ~in_domain(F.col(column), domain)


def _problems(*checks: tuple[str, Column]) -> Column:
    """The names of the failing checks, in the order given."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def duplicate_case_numbers(cases: DataFrame) -> DataFrame:
    """Case numbers held by more than one id, from distinct cases. The
    aggregate ships only (number, count) partials across the network."""
    return (
        cases.where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(F.count(F.lit(1)).alias("_ids"))
        .where(F.col("_ids") > 1)
        .select("case_number", F.lit(True).alias("_dup"))
    )


def case_problems(cases: DataFrame) -> DataFrame:
    """Distinct cases with a ``problems`` array of the rules each breaks."""
    flagged = cases.join(duplicate_case_numbers(cases), "case_number", "left")
    problems = _problems(
        ("duplicate_case_number", F.coalesce(F.col("_dup"), F.lit(False))),
        ("bad_case_type", _outside("case_type", policy.CASE_TYPES)),
        ("bad_status", _outside("status", policy.STATUSES)),
        ("bad_priority", _outside("priority", policy.PRIORITIES)),
        ("null_field", _any_null(REQUIRED_CASE_FIELDS)),
    )
    return flagged.select(*cases.columns, problems.alias("problems"))


def note_problems(notes: DataFrame, cases: DataFrame) -> DataFrame:
    """Distinct notes with ``problems``: orphans and NULL required fields."""
    ids = cases.select(F.col("id").alias("_case")).distinct().withColumn("_known", F.lit(True))
    joined = notes.join(ids, notes["case_id"] == ids["_case"], "left")
    problems = _problems(
        ("orphan_note", F.col("_known").isNull()),
        ("null_field", _any_null(("author", "body", "created_at"))),
    )
    return joined.select(*notes.columns, problems.alias("problems"))


def missing_status_notes(cases: DataFrame, notes: DataFrame) -> DataFrame:
    """Cases whose status isn't the one that their latest status note names:
    the note of the last change is missing. Cases without any status note were
    loaded with their status and are left out. Notes may hold repeated rows."""
    named = {policy.STATUS_NOTE % status: status for status in policy.STATUSES}
    latest = (
        notes.where(F.col("body").isin(list(named)))
        .groupBy(F.col("case_id").alias("id"))
        .agg(F.max(F.struct("created_at", F.col("id").alias("note"), "body")).alias("_last"))
    )
    status = F.create_map(*[F.lit(part) for pair in named.items() for part in pair])[F.col("_last.body")]
    return (
        cases.join(latest.select("id", status.alias("noted_status"), F.col("_last.created_at").alias("noted_at")), "id")
        .where("status <> noted_status")
        .select("id", "status", "noted_status", "noted_at", "updated_at")
    )


def constraint_audit(raw_cases: DataFrame, raw_notes: DataFrame) -> DataFrame:
    """(rule, violations) for every rule, 0 when clean. Takes the tables as
    stored, since repeated ids are one of the rules."""
    # One pass over the cases: everything else derives from the per-id rows
    # (copies share their id, so the first case number is the case number).
    case_ids = raw_cases.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(_any_null(REQUIRED_CASE_FIELDS).cast("int")).alias("_null"),
        F.max(_outside("status", policy.STATUSES).cast("int")).alias("_status"),
        F.max(_outside("case_type", policy.CASE_TYPES).cast("int")).alias("_type"),
        F.max(_outside("priority", policy.PRIORITIES).cast("int")).alias("_priority"),
        F.first("case_number", ignorenulls=True).alias("case_number"),
    )
    case_counts = case_ids.agg(
        F.count(F.when(F.col("_rows") > 1, 1)).alias("cases_repeated_id"),
        F.count(F.when(F.col("_null") == 1, 1)).alias("cases_null"),
        F.count(F.when(F.col("_status") == 1, 1)).alias("cases_bad_status"),
        F.count(F.when(F.col("_type") == 1, 1)).alias("cases_bad_type"),
        F.count(F.when(F.col("_priority") == 1, 1)).alias("cases_bad_priority"),
    )
    numbers = (
        case_ids.where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(F.count(F.lit(1)).alias("_ids"))
        .agg(F.count(F.when(F.col("_ids") > 1, 1)).alias("cases_duplicate_case_number"))
    )
    known = case_ids.select(F.col("id").alias("case_id"))
    note_ids = raw_notes.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(_any_null(REQUIRED_NOTE_FIELDS).cast("int")).alias("_null"),
        F.first("case_id").alias("case_id"),
    )
    orphans = note_ids.join(known, "case_id", "left_anti").agg(F.count(F.lit(1)).alias("notes_orphan"))
    note_counts = note_ids.agg(
        F.count(F.when(F.col("_rows") > 1, 1)).alias("notes_repeated_id"),
        F.count(F.when(F.col("_null") == 1, 1)).alias("notes_null"),
    )
    parts = [case_counts, numbers, note_counts, orphans]
    out = None
    for part in parts:
        pairs = ", ".join(f"'{c}', {c}" for c in part.columns)
        rows = part.select(F.expr(f"stack({len(part.columns)}, {pairs}) AS (rule, violations)"))
        out = rows if out is None else out.unionByName(rows)
    return out.select("rule", F.col("violations").cast("long"))


def unknown_case_refs(cases: DataFrame, commands: DataFrame, notes: DataFrame, requests: DataFrame) -> DataFrame:
    """(source, ref_id, case_id) for references to no snapshot case.
    ``commands`` holds those that target a case.

    Each source is first reduced to its distinct case ids (a map-side
    combined aggregate, so a hot case costs one row per task), those are
    anti-joined with the case ids, and only then are the few unknown ids
    joined back to the references.
    """
    known = cases.select(F.col("id").alias("case_id")).distinct()

    def refs(source: str, df: DataFrame, ref: str) -> DataFrame:
        picked = df.select(F.lit(source).alias("source"), F.col(ref).alias("ref_id"), "case_id")
        unknown = picked.select("case_id").where(F.col("case_id").isNotNull()).distinct().join(known, "case_id", "left_anti")
        matched = picked.join(unknown, "case_id", "left_semi")
        if source == "command":
            matched = matched.unionByName(picked.where(F.col("case_id").isNull()))
        return matched.select("source", "ref_id", "case_id")

    return (
        refs("command", commands, "seq")
        .unionByName(refs("note", notes, "id"))
        .unionByName(refs("request", requests.where(F.col("case_id").isNotNull()), "seq"))
    )


def cascade_delete(raw_cases: DataFrame, raw_notes: DataFrame, ids) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Removes cases with the given ids and every note pointing at them.

    Returns (removed, remaining cases, remaining notes); ``removed`` holds
    one (table_name, id) row per distinct removed row. ``ids`` is a list or
    a DataFrame of ids.
    """
    if isinstance(ids, DataFrame):
        id_df = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
        cases_hit = raw_cases.join(id_df, raw_cases["id"] == id_df["_id"], "left_semi")
        notes_hit = raw_notes.join(id_df, raw_notes["case_id"] == id_df["_id"], "left_semi")
        cases_left = raw_cases.join(id_df, raw_cases["id"] == id_df["_id"], "left_anti")
        notes_left = raw_notes.join(id_df, raw_notes["case_id"] == id_df["_id"], "left_anti")
    else:
        wanted = id_list(ids)
        cases_hit = raw_cases.where(F.col("id").isin(wanted))
        notes_hit = raw_notes.where(F.col("case_id").isin(wanted))
        cases_left = raw_cases.where(~F.col("id").isin(wanted) | F.col("id").isNull())
        notes_left = raw_notes.where(~F.col("case_id").isin(wanted) | F.col("case_id").isNull())
    removed = (
        cases_hit.select(F.lit("cases").alias("table_name"), "id")
        .unionByName(notes_hit.select(F.lit("case_notes").alias("table_name"), "id"))
        .distinct()
    )
    return removed, cases_left, notes_left


def request_problems(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``problems``: timing, status and flow checks."""
    path_case = F.regexp_extract(F.col("path"), r"^/api/cases/([^/?]+)", 1)
    path_id = F.when(path_case.rlike(r"^-?[0-9]+$"), path_case.try_cast("long"))
    case_flow = in_domain(F.col("flow"), policy.CASE_FLOWS)
    mismatch = F.when(
        F.coalesce(case_flow, F.lit(False)),
        F.col("case_id").isNull() | path_id.isNull() | (F.col("case_id") != path_id),
    ).otherwise(F.col("case_id").isNotNull())
    status_null, finish_null = F.col("http_status").isNull(), F.col("finished_at").isNull()
    problems = _problems(
        ("finish_before_start", F.coalesce(F.col("finished_at") < F.col("started_at"), F.lit(False))),
        ("status_without_finish", ~status_null & finish_null),
        ("finish_without_status", status_null & ~finish_null),
        ("unknown_flow", ~F.coalesce(in_domain(F.col("flow"), policy.FLOWS), F.lit(False))),
        ("case_id_mismatch", F.coalesce(mismatch, F.lit(True))),
    )
    return requests.select(*requests.columns, problems.alias("problems"))
