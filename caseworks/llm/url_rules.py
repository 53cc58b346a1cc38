"""Allow and block rules for URLs, matched by joins instead of scans.

A rule names a host and a path. It fits the URLs of that host and of its
subdomains whose path starts with the rule's path. Each URL is expanded into
the host suffixes and path prefixes that a rule could have, the expressions
meet the rules in an equi-join on a short hash, and full digests confirm them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case. Empty if the URL is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def _keyed(frame: DataFrame, expression: Column) -> DataFrame:
    digest = F.sha2(expression, 256)
    return frame.withColumn("digest", digest).withColumn("short", F.conv(F.left("digest", F.lit(8)), 16, 10).cast("long"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """The rule and verdict of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule
    (host and path together) wins; of rules with equal host and path, ``block``
    beats ``allow``. Rows that no rule fits, those with a null or malformed URL
    among them, get a null rule and the ``default`` verdict. Repeated rows stay
    repeated. Returns ``key``, ``host``, ``path``, ``rule``, ``verdict``.
    """
    rules = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    ).where("rule_host <> ''")
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    # Only prefixes as long as some rule's can fit: a short list however many rules there are.
    shapes = rules.select(F.size(F.split("rule_host", "[.]")).alias("labels"), F.length("rule_path").alias("chars")).distinct()
    shape_list = ", ".join(f"struct({labels} AS labels, {chars} AS chars)" for labels, chars in sorted(map(tuple, shapes.collect())))
    rule_keys = _keyed(rules.withColumn("rule", F.concat("rule_host", "rule_path")), F.col("rule"))

    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = parts.withColumn("row", F.monotonically_increasing_id())
    prefixes = F.expr(
        f"array_distinct(transform(array({shape_list}), s -> concat(substring_index(host, '.', -s.labels), left(path, s.chars))))"
        if shape_list
        else "cast(array() AS array<string>)"
    )
    expressions = _keyed(rows.withColumn("expression", F.explode_outer(prefixes)), F.col("expression")).alias("u")
    fits = (F.col("u.short") == F.col("r.short")) & (F.col("u.digest") == F.col("r.digest"))
    found = expressions.join(rule_keys.alias("r"), fits, "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("size"), "rule", "r.verdict")))
    judged = found.groupBy("row", key, "host", "path").agg(best.alias("best"))
    return judged.select(key, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
