"""Decoding raw API requests into typed rows, JVM-side.

``try_parse_json`` says whether a body is valid JSON and of which kind, and
``from_json`` reads its fields: strings come back decoded, other JSON values as
their JSON text, and JSON null or a missing field as NULL. A body that is not
valid JSON is kept verbatim in ``raw``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks import policy

_CREATE = r"^/api/cases/?$"
_TARGETED = r"^/api/cases/([^/]+)/(status|notes)$"
_SCENARIO = r"^/api/scenarios/(.*)$"
_LOADGEN = "/api/loadgen"
_LARGEST_INT = float(2**31 - 1)
BODY_FIELDS = ["citizenName", "caseType", "priority", "status", "officer", "author", "body", "fileName"]


def parsed_body(body: Column) -> Column:
    """VARIANT of the body, or NULL when it is not one complete JSON value.

    The parser stops after the first value, so the body is parsed as the first
    of two array elements: only if nothing else stands beside it does the mark
    come back as the second. Of repeated field names the last one counts.
    """
    mark = F.md5(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


# Whatever stands before a number in JSON text, whole strings included, and the number.
_BEFORE_AND_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def fields_text(body: Column, names: list[str]) -> Column:
    """A struct of top-level fields as text: strings decoded, other values as
    compact JSON text. Of repeated names the last one counts.

    The parser would read numbers as doubles and write them anew. So they are
    put into marked strings first, and keep all their digits.
    """
    mark = F.md5(body)
    opening, closing = F.concat(mark, F.lit("<")), F.concat(F.lit(">"), mark)
    quoted = F.concat(F.lit('$1"'), opening, F.lit("$2"), closing, F.lit('"'))
    read = F.from_json(F.regexp_replace(body, F.lit(_BEFORE_AND_NUMBER), quoted), ", ".join(f"{name} string" for name in names))

    def unmarked(text: Column) -> Column:
        bare = text
        for part in (F.concat(F.lit('"'), opening), F.concat(closing, F.lit('"')), opening, closing):
            bare = F.replace(bare, part)
        return F.when(F.contains(text, mark), bare).otherwise(text)

    return F.transform(F.array(read), lambda row: F.struct(*[unmarked(row[name]).alias(name) for name in names]))[0]


def field_kind(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def path_id(segment: Column) -> Column:
    """A path id: optional minus sign and decimal digits, edge spaces
    ignored, read as a long; NULL when not an integer or out of range."""
    s = F.trim(segment)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("long"))


def operation(method: Column, path: Column) -> Column:
    """What a request asks for: create, set_status, add_note or unknown."""
    targeted = F.regexp_extract(path, _TARGETED, 2)
    return (
        F.when((method == "POST") & path.rlike(_CREATE), F.lit("create"))
        .when((method == "PATCH") & path.rlike(_TARGETED) & (targeted == "status"), F.lit("set_status"))
        .when((method == "POST") & path.rlike(_TARGETED) & (targeted == "notes"), F.lit("add_note"))
        .otherwise(F.lit("unknown"))
    )


def command_targets(command_log: DataFrame) -> DataFrame:
    """(seq, op, case_id) of the commands on a case; bodies are not needed."""
    op = operation(F.col("method"), F.col("path"))
    case_id = path_id(F.regexp_extract("path", _TARGETED, 1))
    return command_log.select("seq", op.alias("op"), case_id.alias("case_id")).where(F.col("op").isin("set_status", "add_note"))


def decode_commands(command_log: DataFrame) -> DataFrame:
    """Typed commands: op, target case and body fields, one row per input row."""
    path, body = F.col("path"), F.col("body")
    op = operation(F.col("method"), path)
    empty = body.isNull() | (body == "")
    parsed = parsed_body(body)
    malformed = ~empty & parsed.isNull()
    staged = command_log.select(
        "seq",
        "ts",
        op.alias("op"),
        F.regexp_extract(path, _TARGETED, 1).alias("_segment"),
        body.alias("_body"),
        F.when(variant_kind(parsed).startswith("OBJECT"), fields_text(body, BODY_FIELDS)).alias("_fields"),
        malformed.alias("_malformed"),
    )

    def field(name: str) -> Column:
        return F.col("_fields")[name]

    actor = (
        F.when(F.col("op") == "set_status", field("officer"))
        .when(F.col("op") == "add_note", field("author"))
    )
    return staged.select(
        "seq",
        "ts",
        "op",
        F.when(F.col("op").isin("set_status", "add_note"), path_id(F.col("_segment"))).alias("case_id"),
        field("citizenName").alias("citizen_name"),
        field("caseType").alias("case_type"),
        field("priority").alias("priority"),
        field("status").alias("status"),
        actor.alias("actor"),
        field("body").alias("note_body"),
        field("fileName").alias("file_name"),
        F.when(F.col("_malformed"), F.col("_body")).alias("raw"),
        F.when(F.col("_malformed"), F.lit("malformed_body")).alias("decode_error"),
    )


def _number_value(v: Column, name: str) -> Column:
    """A finite JSON number field as a double, else NULL (strings never count)."""
    kind = field_kind(v, name)
    numeric = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE") | kind.startswith("FLOAT") | kind.startswith("INT") | kind.startswith("SMALLINT") | kind.startswith("TINYINT")
    value = F.try_variant_get(v, f"$.{name}", "double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(numeric & finite, value)


def _boolean_value(v: Column, name: str) -> Column:
    return F.when(field_kind(v, name) == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean"))


def clamp_intensity(value: Column, is_loadgen: Column) -> Column:
    """Truncated toward zero, floored at 0 and capped at 100 for the load
    generator; NULL for a scenario strength that an int can't hold."""
    truncated = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))
    floored = F.greatest(truncated, F.lit(0).cast("double"))
    capped = F.when(is_loadgen, F.least(floored, F.lit(float(policy.LOADGEN_MAX_RPS)))).otherwise(floored)
    # greatest() and least() skip NULLs, so a missing value must stay NULL here.
    return F.when(value.isNotNull() & (capped <= _LARGEST_INT), capped.cast("int"))


def decode_setting_patches(patches: DataFrame) -> DataFrame:
    """Typed settings patches with the fields that count and a reject reason."""
    path, body = F.col("path"), F.col("body")
    is_loadgen = path == _LOADGEN
    name = F.when(is_loadgen, F.lit(policy.LOADGEN)).when(path.rlike(_SCENARIO), F.regexp_extract(path, _SCENARIO, 1))
    parsed = parsed_body(body)
    staged = patches.select("seq", "ts", name.alias("name"), is_loadgen.alias("_lg"), parsed.alias("_v"))
    v = F.col("_v")
    lg = F.col("_lg")
    is_object = F.coalesce(variant_kind(v).startswith("OBJECT"), F.lit(False))
    enabled = F.when(lg, _boolean_value(v, "running")).otherwise(_boolean_value(v, "enabled"))
    number = F.when(lg, _number_value(v, "rps")).otherwise(_number_value(v, "intensity"))
    known = lg | F.coalesce(F.col("name").isin(list(policy.SCENARIOS)), F.lit(False))
    typed = staged.select(
        "seq",
        "ts",
        "name",
        F.when(is_object, enabled).alias("enabled"),
        F.when(is_object, clamp_intensity(number, lg)).alias("intensity"),
        (is_object & number.isNotNull()).alias("_numbered"),
        is_object.alias("_obj"),
        known.alias("_known"),
    )
    reason = (
        F.when(~F.col("_obj"), F.lit("malformed_body"))
        .when(~F.col("_known"), F.lit("unknown_setting"))
        .when(F.col("_numbered") & F.col("intensity").isNull(), F.lit("out_of_range"))
        .when(F.col("enabled").isNull() & F.col("intensity").isNull(), F.lit("no_fields"))
    )
    return typed.select("seq", "ts", "name", "enabled", "intensity", reason.alias("reject_reason"))
