"""Answering every logged queue and search request at once.

Requests are reduced to their distinct filter sets first. Filter sets
without a search text are answered from one cube aggregate of the cases
over (status, case_type, priority, breached, text length), matched by
grouping id. Filter sets with a search text find candidate cases through an
equi-join on the rarest piece of the pattern's longest literal run (a necessary
condition for a match), and every candidate is then checked with the exact
ILIKE rule, so the work grows with the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import ESCAPED_BACKSLASH, breached_true, contains_pattern, like_literal, nonempty
from caseworks.operators.queue import summarize_totals
from caseworks.plans.ordering import stable

# Searches find candidates by pieces of the longest of these lengths that fits.
PIECE_LENGTHS = (1, 2, 3, 5, 8)
BROADCAST_PIECES = 1_000_000
_FILTERS = ["status", "case_type", "priority"]


def _param(query: Column, name: str) -> Column:
    """First value of ``name`` in a query string, URL-decoded ('+' is a space)."""
    raw = F.regexp_extract(query, rf"(?:^|&){name}=([^&]*)", 1)
    present = query.rlike(rf"(?:^|&){name}=")
    return F.when(present, F.coalesce(F.try_url_decode(raw), raw))


def _number(text: Column, default: int) -> Column:
    beyond = F.when(text.startswith("-"), F.lit(-(2**31))).otherwise(F.lit(2**31 - 1))
    value = F.when(text.rlike(r"^-?[0-9]+$"), F.coalesce(text.try_cast("int"), beyond))
    return F.coalesce(value, F.lit(default))


def parse_queue_requests(requests: DataFrame) -> DataFrame:
    """(seq, status, case_type, priority, q, breached_only, page, page_size)
    for every GET of the queue route."""
    queue = requests.where((F.col("method") == "GET") & F.col("path").startswith("/api/cases?"))
    q = F.expr("substring(path, instr(path, '?') + 1)")
    page = F.greatest(F.lit(1), _number(_param(q, "page"), 1))
    size = F.least(
        F.lit(policy.MAX_PAGE_SIZE), F.greatest(F.lit(policy.MIN_PAGE_SIZE), _number(_param(q, "pageSize"), policy.PAGE_SIZE))
    )
    return queue.select(
        "seq",
        nonempty(_param(q, "status")).alias("status"),
        nonempty(_param(q, "type")).alias("case_type"),
        nonempty(_param(q, "priority")).alias("priority"),
        nonempty(_param(q, "q")).alias("q"),
        F.coalesce(_param(q, "slaBreached") == "true", F.lit(False)).alias("breached_only"),
        page.cast("int").alias("page"),
        size.cast("int").alias("page_size"),
    )


def _literal_key(q: Column) -> Column:
    """Lower-cased longest run of literal characters of the search pattern."""
    pattern = F.regexp_replace(like_literal(q), r"\\\\", ESCAPED_BACKSLASH)
    pieces = F.split(pattern, r"(?<!\\)[%_]")
    unescaped = F.transform(
        pieces, lambda p: F.regexp_replace(F.regexp_replace(p, r"\\(.)", "$1"), ESCAPED_BACKSLASH, r"\\")
    )
    longest = F.aggregate(
        unescaped, F.lit(""), lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc)
    )
    return F.lower(longest)


def _wildcards(q: Column) -> Column:
    """Number of single-character wildcards in a pattern with no literal run."""
    return F.length(F.regexp_replace(like_literal(q), r"[^_]", ""))


def _combo_key(*cols: Column) -> Column:
    return F.to_json(F.struct(*cols))


def _gid(filters: list[Column], breached_only: Column) -> Column:
    """grouping_id of the aggregate cell holding a filter set: a bit per
    column the filter set leaves open, status being the highest of the five
    grouping columns (status, case_type, priority, breached, length)."""
    gid = F.lit(0)
    for i, f in enumerate(filters):
        gid = gid + F.when(f.isNull(), F.lit(1 << (4 - i))).otherwise(F.lit(0))
    return gid + F.when(breached_only, F.lit(0)).otherwise(F.lit(1 << 1))


def _pieces(text: Column, length: Column) -> Column:
    """All substrings of ``length`` characters; none if the text is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.when(F.length(text) >= length, F.transform(starts, lambda at: text.substr(at, length)))


def search_candidates(searched: DataFrame, cases: DataFrame) -> DataFrame:
    """(_combo, id) of the cases that hold the rarest piece of a search's
    literal text ``_key`` in their name or number."""
    length = F.greatest(*[F.when(F.length("_key") >= n, F.lit(n)) for n in PIECE_LENGTHS])
    asked = stable(searched.select("_combo", length.alias("_k"), F.explode(_pieces(F.col("_key"), length)).alias("_piece")))
    wanted = stable(asked.select("_piece").distinct())
    if wanted.count() <= BROADCAST_PIECES:
        wanted = F.broadcast(wanted)
    # At most as many as PIECE_LENGTHS has.
    lengths = [F.lit(row["_k"]) for row in asked.select("_k").distinct().collect()] or [F.lit(1)]
    texts = cases.select("id", F.explode(F.array(F.lower("citizen_name"), F.lower("case_number"))).alias("_text"))
    texts = texts.select("id", "_text", F.explode(F.array(*lengths)).alias("_k"))
    pieces = texts.select("id", F.explode(_pieces(F.col("_text"), F.col("_k"))).alias("_piece"))
    found = stable(pieces.join(wanted, "_piece").distinct())
    counts = found.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    ranked = F.struct(F.coalesce("_n", F.lit(0)), "_piece")
    rarest = asked.join(counts, "_piece", "left").groupBy("_combo").agg(F.min(ranked)["_piece"].alias("_piece"))
    return rarest.join(found, "_piece").select("_combo", "id")


def queue_request_totals(requests: DataFrame, cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """(seq, total, page, page_size, pages) for every logged queue request."""
    parsed = parse_queue_requests(requests)
    # Read by both the filter-set list and the final join, so stored once.
    keyed = stable(
        parsed.withColumn("_combo", _combo_key(*[F.col(c) for c in _FILTERS], F.col("q"), F.col("breached_only")))
    )
    combos = keyed.select("_combo", *_FILTERS, "q", "breached_only").distinct().withColumn("_key", _literal_key(F.col("q")))

    breached = breached_true(F.col("status"), F.col("sla_due_date"), as_of)
    prepared = cases.select(
        "id",
        *_FILTERS,
        breached.alias("breached"),
        "citizen_name",
        "case_number",
        F.greatest(F.length(F.lower("citizen_name")), F.length(F.lower("case_number"))).alias("_len"),
    )

    # Filter sets without a literal run: every subset of the four filter
    # columns, always grouped by text length.
    dims = [*_FILTERS, "breached"]
    sets = [[d for j, d in enumerate(dims) if mask >> j & 1] + ["_len"] for mask in range(1 << len(dims))]
    cube = prepared.groupingSets(sets, *dims, "_len").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    plain = combos.where(F.col("q").isNull() | (F.col("_key") == ""))
    plain = plain.withColumn("_need", F.when(F.col("q").isNull(), F.lit(0)).otherwise(_wildcards(F.col("q"))))
    plain = plain.withColumn("_cell", _gid([F.col(c) for c in _FILTERS], F.col("breached_only")))
    cond = [plain["_cell"] == cube["_gid"]]
    for c in _FILTERS:
        cond.append(plain[c].eqNullSafe(cube[c]))
    cond.append(F.when(plain["breached_only"], cube["breached"] == F.lit(True)).otherwise(cube["breached"].isNull()))
    cond.append(cube["_len"] >= plain["_need"])
    plain_totals = plain.join(cube, cond, "left").groupBy("_combo").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))

    # Filter sets with a search text: candidates, then the exact rule.
    searched = combos.where(F.col("_key") != "")
    candidates = searched.select("_combo", *_FILTERS, "q", "breached_only").join(search_candidates(searched, prepared), "_combo")
    c = prepared.alias("c")
    checked = candidates.join(c, "id").where(
        (contains_pattern(F.col("c.citizen_name"), F.col("q")) | contains_pattern(F.col("c.case_number"), F.col("q")))
    )
    for f in _FILTERS:
        checked = checked.where(candidates[f].isNull() | (candidates[f] == F.col(f"c.{f}")))
    checked = checked.where(~candidates["breached_only"] | F.col("c.breached"))
    searched_totals = (
        searched.select("_combo")
        .join(checked.select("_combo", "id").distinct().groupBy("_combo").agg(F.count(F.lit(1)).alias("total")), "_combo", "left")
        .select("_combo", F.coalesce(F.col("total"), F.lit(0)).alias("total"))
    )

    totals = plain_totals.unionByName(searched_totals)
    answered = keyed.join(totals, "_combo").select(
        "seq", F.col("total").cast("long").alias("total"), F.col("page").alias("_page"), F.col("page_size").alias("_size")
    )
    return summarize_totals(answered, F.col("_page"), F.col("_size")).select("seq", "total", "page", "page_size", "pages")
