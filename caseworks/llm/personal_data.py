"""Personal data in texts: by fixed patterns, and by the words around it.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. These
are the seeds for what the patterns miss, such as phone numbers without a country
code. Words that stand around many different seeds of one kind, and around little
else that looks like an identifier, form a context of that kind. Everything found
in such a context is of the kind too, and counts as known in the next round,
where it can show further contexts.

Texts are read once, by built-in functions. All later steps work on what was
found in them, with a few words from either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# What a text must hold to be searched for a kind, and the kind's pattern. Runs are
# matched as a whole and only from their start, so long ones take no longer.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11}", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    # Not personal data by itself, but of a form that identifiers have.
    "other": (r"@|[0-9](?:[().:/\x20-]{0,2}[0-9]){5}", r"(?<![^\s@])[^\s@]{1,64}+@[^\s@]{1,64}+|(?<![0-9])[0-9](?:[().:/\x20-]{0,2}[0-9]){5,}+"),
}
AROUND = 60  # characters kept on either side, for two words before and one behind
ROUNDS = 3
LEAST_KNOWN = 5
LEAST_SHARE = 0.8


def _matches(text: Column, kind: str) -> Column:
    """What matches a kind's pattern: its number, the characters since the match
    before it, and what stands around it."""
    hint, pattern = (F.lit(part) for part in PATTERNS[kind])
    cut = F.array(F.struct(F.split(text, pattern, -1).alias("parts"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("values")))

    def one(parts: Column, value: Column, i: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(parts[i]).alias("gap"),
            value.alias("value"),
            F.right(parts[i], F.lit(AROUND)).alias("before"),
            F.left(parts[i + 1], F.lit(AROUND)).alias("after"),
        )

    found = F.transform(cut, lambda c: F.transform(c["values"], lambda value, i: one(c["parts"], value, i)))[0]
    return F.when(F.regexp_like(text, hint), found)


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match has the numbers that its kind asks for."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    small = F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _spans(rows: DataFrame) -> DataFrame:
    """All matches that hold, with their place in the text; of the others, only
    those apart from any known kind."""
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        rows.select("row", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
        .withColumn("start", F.col("end") - F.length("value"))
        .where(_holds(F.col("kind"), F.col("value")))
    )
    by_start = Window.partitionBy("row").orderBy("start")
    known = F.col("kind") != "other"
    reach = F.max(F.when(known, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    coming = F.min(F.when(known, F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    met = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(coming < F.col("end"), F.lit(False))
    return spans.withColumn("met", met).where(known | ~F.col("met")).drop("met", "gap", "nth")


def _contexts() -> Column:
    """The words around a match, in lower case: two before it, one before it, and
    one on either side."""
    before = F.split(F.trim(F.regexp_replace(F.lower("before"), r"\s+", " ")), " ")
    after = F.split(F.trim(F.regexp_replace(F.lower("after"), r"\s+", " ")), " ")[0]
    last, second = F.try_element_at(before, F.lit(-1)), F.try_element_at(before, F.lit(-2))
    last = F.when(last != "", last)
    return F.array_compact(F.array(F.concat(second, F.lit(" "), last, F.lit(" _")), F.concat(last, F.lit(" _")), F.concat(last, F.lit(" _ "), after)))


def _discovered(spans: DataFrame) -> DataFrame:
    """(value, found): values without a kind that stand in contexts of one.

    Each distinct value counts once in a context, however often it is repeated."""
    kind = F.when(F.col("kind") != "other", F.col("kind")).alias("kind")
    edges = spans.select(F.explode(_contexts()).alias("context"), "value", kind).distinct()
    # Only contexts of enough values, some of them new, can show anything.
    useful = edges.groupBy("context").agg(F.count("*").alias("values"), F.count_if(F.col("kind").isNull()).alias("new"))
    edges = edges.join(useful.where((F.col("values") >= LEAST_KNOWN) & (F.col("new") > 0)).select("context"), "context").checkpoint()
    found = edges.select("value", F.lit(None).cast("string").alias("found")).limit(0)
    for _ in range(ROUNDS):
        known = edges.join(found, "value", "left").select("context", "value", F.coalesce("kind", "found").alias("kind"))
        counts = known.groupBy("context", "kind").agg(F.count("*").alias("count"))
        of_all = F.sum("count").over(Window.partitionBy("context"))
        sure = (
            counts.withColumn("share", F.col("count") / (of_all + 1))
            .where((F.col("count") >= LEAST_KNOWN) & (F.col("share") >= LEAST_SHARE) & F.col("kind").isNotNull())
            .select("context", "share", F.col("kind").alias("of"))
        )
        new = edges.where("kind IS NULL").join(sure, "context")
        found = new.groupBy("value").agg(F.max_by("of", F.struct("share", "of")).alias("found")).checkpoint()
    return found


def _listed(spans: Column) -> Column:
    return F.transform(F.array_sort(spans), lambda s: F.struct(F.element_at(F.lit(list(KINDS)), s["rank"]).alias("kind"), s["start"], s["end"]))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``by_pattern`` and ``found`` for every row.

    Both are arrays of (kind, start, end) in code points, the end exclusive, in
    order of their starts and then of ``KINDS``. ``by_pattern`` has what fixed
    patterns find; ``found`` also has what its context gives away. Null and empty
    texts have empty arrays. Keys may be null or repeated.
    """
    body = F.col(text).cast("string")
    matches = F.flatten(F.array_compact(F.array(*[_matches(body, kind) for kind in PATTERNS])))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias(key), matches.alias("matches")).checkpoint()
    spans = _spans(rows).checkpoint()
    others = spans.where("kind = 'other'").join(_discovered(spans), "value").withColumn("kind", F.col("found"))
    every = spans.where("kind <> 'other'").withColumn("found", F.lit(None)).unionByName(others)
    span = F.struct("start", F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int").alias("rank"), "end")
    listed = every.groupBy("row").agg(
        _listed(F.collect_list(F.when(F.col("found").isNull(), span))).alias("by_pattern"), _listed(F.collect_list(span)).alias("found")
    )
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    found = [F.coalesce(c, none).alias(c) for c in ("by_pattern", "found")]
    return rows.select("row", key).join(listed, "row", "left").select(key, *found)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
