"""The triage queue: filters, search, breach flags, ordering and pages.

The queue order is priority rank, then due date ascending with NULLs last,
then id. Shallow pages are planned as a distributed top-k
(``TakeOrderedAndProject``); deep pages and bulk positions use the
range-partitioned numbering of ``plans.ordering``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import (
    breached_true,
    contains_pattern,
    days_between,
    display_date,
    id_list,
    nonempty,
    sla_breached,
    sla_due,
    slug,
    triage_rank,
    ts_lit,
)
from caseworks.plans.ordering import number_rows
from caseworks.sources.schemas import CASE_COLUMNS

# Pages whose last row lies beyond this rank are read from a full numbering
# instead of a per-partition top-k.
TOP_K_LIMIT = 10_000


@dataclass(frozen=True)
class QueueFilters:
    """The queue's filters. ``None`` or ``''`` means no filter."""

    status: str | None = None
    case_type: str | None = None
    priority: str | None = None
    q: str | None = None
    breached_only: bool = False


def clamp_page(page) -> int:
    """Pages below 1 become 1. Non-numeric pages are an error."""
    value = int(page) if page is not None else 1
    return max(1, value)


def clamp_page_size(page_size) -> int:
    """Page sizes are clamped to 1..100."""
    value = int(page_size) if page_size is not None else policy.PAGE_SIZE
    return min(policy.MAX_PAGE_SIZE, max(policy.MIN_PAGE_SIZE, value))


def with_breach_flag(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    return cases.withColumn("sla_breached", sla_breached(F.col("status"), F.col("sla_due_date"), as_of))


def sla_breach_flag(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """(id, sla_breached) per case."""
    return cases.select("id", sla_breached(F.col("status"), F.col("sla_due_date"), as_of).alias("sla_breached"))


def filter_cases(cases: DataFrame, status=None, case_type=None, priority=None) -> DataFrame:
    """Cases equal to every given value; equality reaches the Parquet scan."""
    out = cases
    for column, value in (("status", status), ("case_type", case_type), ("priority", priority)):
        if value not in (None, ""):
            out = out.where(F.col(column) == F.lit(value))
    return out


def search_condition(q) -> Column | None:
    """Case-insensitive ``%q%`` match on citizen name or case number."""
    if q in (None, ""):
        return None
    pattern = F.lit(q) if isinstance(q, str) else q
    return contains_pattern(F.col("citizen_name"), pattern) | contains_pattern(F.col("case_number"), pattern)


def search_cases(cases: DataFrame, q=None) -> DataFrame:
    """(id, case_number) of the cases matching the search text."""
    cond = search_condition(q)
    out = cases if cond is None else cases.where(cond)
    return out.select("id", "case_number")


def overdue_cases(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """Open cases due strictly before ``as_of`` with the days overdue."""
    return cases.where(breached_true(F.col("status"), F.col("sla_due_date"), as_of)).select(
        "id", "priority", "sla_due_date", days_between(ts_lit(as_of), F.col("sla_due_date")).alias("days_overdue")
    )


def lookup_cases(cases: DataFrame, ids, as_of=policy.AS_OF) -> DataFrame:
    """Cases whose id is in ``ids`` with their breach flag. ``ids`` is a list
    (pushed to the scan as an IN filter) or a DataFrame with an ``id`` column
    (a semi join, so repeated ids give one row)."""
    if isinstance(ids, DataFrame):
        # Distinct ids first: a hot id then costs one row per task, not one per request.
        picked = cases.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id", "left_semi")
    else:
        picked = cases.where(F.col("id").isin(id_list(ids)))
    return with_breach_flag(picked, as_of)


def sla_due_date(cases: DataFrame) -> DataFrame:
    """(id, computed_due): created_at plus the SLA days of the priority."""
    return cases.select("id", sla_due(F.col("created_at"), F.col("priority")).alias("computed_due"))


def due_date_mismatches(cases: DataFrame) -> DataFrame:
    """Cases whose stored due date is missing or off the priority rule."""
    expected = sla_due(F.col("created_at"), F.col("priority"))
    diff_us = F.unix_micros(F.col("sla_due_date")) - F.unix_micros(F.col("expected_due"))
    return (
        cases.select("id", "priority", "sla_due_date", expected.alias("expected_due"))
        .where(F.col("sla_due_date").isNull() | (F.col("sla_due_date") != F.col("expected_due")))
        .withColumn(
            "diff_seconds",
            # Whole seconds rounded toward zero.
            F.when(diff_us < 0, -F.floor(-diff_us / F.lit(1_000_000))).otherwise(F.floor(diff_us / F.lit(1_000_000))).cast("long"),
        )
    )


def display_columns(cases: DataFrame) -> DataFrame:
    """Report-ready dates, slugs and officer names."""
    return cases.select(
        "id",
        display_date(F.col("created_at")).alias("created_display"),
        display_date(F.col("sla_due_date")).alias("due_display"),
        display_date(F.col("closed_at")).alias("closed_display"),
        slug(F.col("status")).alias("status_slug"),
        slug(F.col("priority")).alias("priority_slug"),
        F.coalesce(nonempty(F.col("assigned_officer")), F.lit("Unassigned")).alias("officer_display"),
    )


def queue_order() -> list[Column]:
    """The triage order as sort expressions over a ``rank`` column."""
    return [F.col("rank").asc(), F.col("sla_due_date").asc_nulls_last(), F.col("id").asc()]


def triage_order(cases: DataFrame) -> DataFrame:
    """(id, rank, sla_due_date, position) with 1-based triage positions."""
    ranked = cases.select("id", triage_rank(F.col("priority")).alias("rank"), "sla_due_date")
    return number_rows(ranked, queue_order(), "position")


def paginate_all(cases: DataFrame, page_size=policy.PAGE_SIZE) -> DataFrame:
    """Position, page and row within page for every case at once."""
    size = clamp_page_size(page_size)
    positions = triage_order(cases)
    page = F.ceil(F.col("position") / F.lit(size)).cast("long")
    return positions.select(
        "id",
        "position",
        page.alias("page"),
        (F.col("position") - (page - 1) * F.lit(size)).cast("int").alias("page_row"),
    )


def apply_filters(cases: DataFrame, filters: QueueFilters, as_of=policy.AS_OF) -> DataFrame:
    """Equality filters, search and the breached-only switch."""
    out = filter_cases(cases, filters.status, filters.case_type, filters.priority)
    cond = search_condition(filters.q)
    if cond is not None:
        out = out.where(cond)
    if filters.breached_only:
        out = out.where(breached_true(F.col("status"), F.col("sla_due_date"), as_of))
    return out


def count_matching(cases: DataFrame, filters: QueueFilters = QueueFilters(), as_of=policy.AS_OF) -> DataFrame:
    """One row: the number of cases passing every filter."""
    return apply_filters(cases, filters, as_of).agg(F.count(F.lit(1)).alias("total"))


def _cases_at(matching: DataFrame, positions: DataFrame, as_of) -> DataFrame:
    """The cases at a few positions. At most some pages' rows are looked up, so
    they are sent to the cases, and repeated copies are dropped afterwards."""
    rows = matching.join(F.broadcast(positions.select("id", "position")), "id").distinct()
    return with_breach_flag(rows, as_of).select("position", *CASE_COLUMNS, "sla_breached")


def _ranked(matching: DataFrame) -> DataFrame:
    """What orders the queue, one row for each case."""
    return matching.select("id", triage_rank(F.col("priority")).alias("rank"), "sla_due_date").distinct()


def queue_page(
    cases: DataFrame,
    filters: QueueFilters = QueueFilters(),
    as_of=policy.AS_OF,
    page=1,
    page_size=policy.PAGE_SIZE,
) -> DataFrame:
    """One page of the triage queue with overall positions and breach flags.
    Repeated copies of a case count once."""
    page, size = clamp_page(page), clamp_page_size(page_size)
    start = (page - 1) * size
    matching = apply_filters(cases, filters, as_of)
    ranked = _ranked(matching)
    if start + size <= TOP_K_LIMIT:
        # A distributed top-k: each partition keeps its best rows and one
        # task merges at most TOP_K_LIMIT of them, so the window is bounded.
        top = ranked.orderBy(*queue_order()).limit(start + size)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*queue_order())).cast("long"))
    else:
        numbered = number_rows(ranked, queue_order(), "position")
    return _cases_at(matching, numbered.where((F.col("position") > start) & (F.col("position") <= start + size)), as_of)


def queue_pages(
    cases: DataFrame, filters: QueueFilters, pages: list[int], as_of=policy.AS_OF, page_size=policy.PAGE_SIZE
) -> DataFrame:
    """Several pages of one filtered queue at once, near and far ones. Repeated
    copies of a case count once."""
    size = clamp_page_size(page_size)
    matching = apply_filters(cases, filters, as_of)
    positions = number_rows(_ranked(matching), queue_order(), "position")
    wanted = F.ceil(F.col("position") / F.lit(size)).isin(sorted({clamp_page(page) for page in pages}))
    return _cases_at(matching, positions.where(wanted), as_of)


def page_summary(
    cases: DataFrame,
    filters: QueueFilters = QueueFilters(),
    as_of=policy.AS_OF,
    page=1,
    page_size=policy.PAGE_SIZE,
) -> DataFrame:
    """Total matches, shown rows, page count and up to five page links."""
    page, size = clamp_page(page), clamp_page_size(page_size)
    return summarize_totals(count_matching(cases, filters, as_of), F.lit(page), F.lit(size))


def summarize_totals(totals: DataFrame, page: Column, size: Column) -> DataFrame:
    """Page arithmetic over a ``total`` column, for one or many requests."""
    total = F.col("total")
    pages = F.greatest(F.lit(1).cast("long"), F.ceil(total / size).cast("long"))
    first = F.greatest(F.lit(1).cast("long"), page.cast("long") - 2)
    last = F.least(pages, first + 4)
    links = F.when((pages > 1) & (first <= last), F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    return totals.select(
        "*",
        page.cast("int").alias("page"),
        size.cast("int").alias("page_size"),
        F.when(total == 0, F.lit(0)).otherwise((page.cast("long") - 1) * size + 1).cast("long").alias("from_row"),
        F.least(total, page.cast("long") * size).cast("long").alias("to_row"),
        pages.alias("pages"),
        links.alias("page_links"),
    )
