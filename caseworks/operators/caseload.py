"""Caseload analytics: counts, totals, time to close, the dashboard and its
breakdowns.

The dashboard reads the cases once: one grouping-sets aggregate yields the
per-status, per-type and per-priority counts and the overall totals, and a
second aggregate over that small result folds it into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import (
    breached_true,
    is_open,
    micros_between,
    round_half_away_tenths,
    ts_lit,
)

_DIM_COLS = [d for d, _ in policy.DIMENSIONS]


def _count_by(cases: DataFrame, column: str) -> DataFrame:
    return cases.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def count_by_status(cases: DataFrame) -> DataFrame:
    """Cases per exact status value."""
    return _count_by(cases, "status")


def count_by_type(cases: DataFrame) -> DataFrame:
    """Cases per exact case type value."""
    return _count_by(cases, "case_type")


def count_by_priority(cases: DataFrame) -> DataFrame:
    """Cases per exact priority value."""
    return _count_by(cases, "priority")


def _closed_micros(cases_closed_at: Column, created_at: Column) -> Column:
    return micros_between(cases_closed_at, created_at).cast("decimal(38,0)")


def _measures(as_of) -> list[Column]:
    """Partial sums that every caseload aggregate shares."""
    closed = F.col("closed_at").isNotNull()
    return [
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(is_open(F.col("status")), 1)).alias("open"),
        F.count(F.when(breached_true(F.col("status"), F.col("sla_due_date"), as_of), 1)).alias("sla_breaches"),
        F.count(F.when(closed, 1)).alias("closed_n"),
        F.sum(F.when(closed, _closed_micros(F.col("closed_at"), F.col("created_at")))).alias("closed_us"),
    ]


def caseload_totals(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """One row: total, open and SLA-breached cases (zeros on empty input)."""
    return cases.agg(*_measures(as_of)).select("total", "open", "sla_breaches")


def avg_days_to_close(cases: DataFrame) -> DataFrame:
    """One row: mean days from creation to closing over cases with a
    ``closed_at``, rounded half away from zero to one decimal; NULL when none.
    The sum is a 38-digit decimal, so it cannot overflow."""
    return cases.agg(*_measures(policy.AS_OF)).select(
        round_half_away_tenths(F.col("closed_us"), F.col("closed_n")).alias("avg_days_to_close")
    )


def _domain_rows(spark) -> DataFrame:
    rows = [(dim, label) for dim, labels in policy.DIMENSIONS for label in labels]
    return spark.createDataFrame(rows, "dimension string, label string")


def _dimension_counts(cases: DataFrame, as_of) -> DataFrame:
    """Grouping-sets aggregate: one row per (dimension, label) plus the
    overall row, in a single pass over ``cases``."""
    sets = [[c] for c in _DIM_COLS] + [[]]
    grouped = cases.groupingSets(sets, *_DIM_COLS).agg(*_measures(as_of), F.grouping_id().alias("_gid"))
    # grouping_id sets a bit for every grouping column left out of the set.
    gid_of = {c: sum(1 << (len(_DIM_COLS) - 1 - j) for j, o in enumerate(_DIM_COLS) if o != c) for c in _DIM_COLS}
    dimension = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for c in _DIM_COLS:
        dimension = F.when(F.col("_gid") == gid_of[c], F.lit(c)).otherwise(dimension)
        label = F.when(F.col("_gid") == gid_of[c], F.col(c)).otherwise(label)
    return grouped.select(dimension.alias("dimension"), label.alias("label"), "*")


def zero_filled_counts(cases: DataFrame) -> DataFrame:
    """(dimension, label, n) for every value seen and every domain label,
    the latter with 0 when absent."""
    counts = _count_dimensions(cases)
    zeros = _domain_rows(cases.sparkSession).withColumn("n", F.lit(0).cast("long"))
    return counts.unionByName(zeros).groupBy("dimension", "label").agg(F.sum("n").alias("n"))


def _count_dimensions(cases: DataFrame) -> DataFrame:
    stacked = cases.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("label")) for c in _DIM_COLS])
        ).alias("d")
    )
    return stacked.groupBy("d.dimension", "d.label").agg(F.count(F.lit(1)).alias("n"))


def percent_of_max(counts: DataFrame) -> DataFrame:
    """Each label's count as ``floor(n / max(1, m) * 100 + 0.5)``, m the
    largest count of its dimension. ``counts`` holds (dimension, label, n)
    for a handful of labels, so the per-dimension window is small."""
    m = F.max("n").over(Window.partitionBy("dimension"))
    ratio = F.col("n").cast("double") / F.greatest(F.lit(1), m).cast("double")
    return counts.select(
        "dimension", "label", "n", F.floor(ratio * F.lit(100.0) + F.lit(0.5)).cast("int").alias("pct")
    )


def _zero_filled_map(entries: Column, domain) -> Column:
    """A label -> count map holding ``entries`` plus each missing domain label at 0."""
    seen = F.map_from_entries(entries)
    zeros = F.create_map(*[x for label in domain for x in (F.lit(label), F.lit(0).cast("long"))])
    missing = F.map_filter(zeros, lambda k, v: ~F.array_contains(F.map_keys(seen), k))
    return F.map_concat(seen, missing)


def dashboard(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """One row: total, open, sla_breaches, avg_days_to_close and the
    zero-filled ``by_status``, ``by_type`` and ``by_priority`` maps."""
    parts = _dimension_counts(cases, as_of)

    def entries(dim: str) -> Column:
        return F.filter(
            F.collect_list(F.when(F.col("dimension") == dim, F.struct(F.col("label"), F.col("total")))),
            lambda e: e.isNotNull(),
        )

    overall = F.col("dimension").isNull()
    folded = parts.agg(
        F.coalesce(F.sum(F.when(overall, F.col("total"))), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(overall, F.col("open"))), F.lit(0)).cast("long").alias("open"),
        F.coalesce(F.sum(F.when(overall, F.col("sla_breaches"))), F.lit(0)).cast("long").alias("sla_breaches"),
        F.sum(F.when(overall, F.col("closed_us"))).alias("closed_us"),
        F.coalesce(F.sum(F.when(overall, F.col("closed_n"))), F.lit(0)).alias("closed_n"),
        entries("status").alias("s"),
        entries("case_type").alias("t"),
        entries("priority").alias("p"),
    )
    return folded.select(
        "total",
        "open",
        "sla_breaches",
        round_half_away_tenths(F.col("closed_us"), F.col("closed_n")).alias("avg_days_to_close"),
        _zero_filled_map(F.col("s"), policy.STATUSES).alias("by_status"),
        _zero_filled_map(F.col("t"), policy.CASE_TYPES).alias("by_type"),
        _zero_filled_map(F.col("p"), policy.PRIORITIES).alias("by_priority"),
    )


def dashboard_of_counts(counts: DataFrame) -> DataFrame:
    """The dashboard from kept counts: (dimension, label, n), with the labels'
    counts and, without a label, total, open, sla_breaches, closed_n and closed_us."""

    def one(dimension: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("dimension") == dimension, F.col("n"))), F.lit(0).cast("decimal(38,0)"))

    def labels(dimension: str) -> Column:
        return F.collect_list(F.when(F.col("dimension") == dimension, F.struct("label", F.col("n").cast("long").alias("n"))))

    totals = [one(c).cast("long").alias(c) for c in ("total", "open", "sla_breaches", "closed_n")]
    folded = counts.agg(*totals, one("closed_us").alias("closed_us"), *[labels(column).alias(column) for column, _ in policy.DIMENSIONS])
    maps = [
        _zero_filled_map(F.col(column), domain).alias(name)
        for name, (column, domain) in zip(("by_status", "by_type", "by_priority"), policy.DIMENSIONS)
    ]
    days = round_half_away_tenths(F.col("closed_us"), F.col("closed_n")).alias("avg_days_to_close")
    return folded.select("total", "open", "sla_breaches", days, *maps)


def officer_workload(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """Total, open, breached and closed cases per exact officer; unassigned
    cases form the NULL group. Partial aggregation keeps a busy officer from
    concentrating rows in one task."""
    return cases.groupBy("assigned_officer").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(is_open(F.col("status")), 1)).alias("open"),
        F.count(F.when(breached_true(F.col("status"), F.col("sla_due_date"), as_of), 1)).alias("breached"),
        F.count(F.when(F.col("closed_at").isNotNull(), 1)).alias("closed"),
    )


def breach_by_type_priority(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """Open and breached counts per (type, priority), per type, per priority
    and overall; NULL marks a subtotal. The overall row is always present."""
    measures = [
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(is_open(F.col("status")), 1)).alias("open"),
        F.count(F.when(breached_true(F.col("status"), F.col("sla_due_date"), as_of), 1)).alias("breached"),
    ]
    cubed = cases.cube("case_type", "priority").agg(*measures)
    zero = cases.sparkSession.createDataFrame(
        [(None, None, 0, 0, 0)], "case_type string, priority string, total long, open long, breached long"
    )
    return (
        cubed.unionByName(zero)
        .groupBy("case_type", "priority")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("total", "open", "breached")])
    )


def daily_intake_and_closures(cases: DataFrame) -> DataFrame:
    """Cases created and closed per UTC calendar day, one pass over the cases."""
    events = cases.select(
        F.explode(
            F.array(
                F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("x")),
                F.struct(F.to_date("closed_at").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("x")),
            )
        ).alias("e")
    ).where(F.col("e.day").isNotNull())
    return events.groupBy(F.col("e.day").alias("day")).agg(
        F.sum("e.c").cast("long").alias("created"), F.sum("e.x").cast("long").alias("closed")
    )


def _backlog_changes(cases: DataFrame, *keys: str) -> DataFrame:
    """By how much the open and overdue cases of each group change per day.

    Each case contributes +1 on the day it starts counting and -1 on the day
    it stops, so a backlog is a running sum over a calendar of days, whose
    length depends on the time span and not on the number of cases.
    """
    created = F.to_date("created_at")
    closed = F.to_date("closed_at")
    # greatest() skips NULLs, so a case without a due date is kept out explicitly.
    overdue_from = F.when(F.col("sla_due_date").isNotNull(), F.greatest(created, F.to_date("sla_due_date")))

    def span(start: Column, measure: str) -> list[Column]:
        live = closed.isNull() | (closed > start)
        return [
            F.when(live, F.struct(start.alias("day"), F.lit(measure).alias("m"), F.lit(1).alias("d"))),
            F.when(live & closed.isNotNull(), F.struct(closed.alias("day"), F.lit(measure).alias("m"), F.lit(-1).alias("d"))),
        ]

    return (
        cases.select(*keys, F.explode(F.array(*span(created, "open"), *span(overdue_from, "overdue"))).alias("e"))
        .where(F.col("e").isNotNull() & F.col("e.day").isNotNull())
        .groupBy(*keys, F.col("e.day").alias("day"))
        .agg(
            F.sum(F.when(F.col("e.m") == "open", F.col("e.d"))).alias("d_open"),
            F.sum(F.when(F.col("e.m") == "overdue", F.col("e.d"))).alias("d_overdue"),
        )
    )


def _backlog_days(cases: DataFrame, as_of) -> Column:
    """All days from the first creation to the day before ``as_of``, as an array."""
    last_day = F.date_sub(F.to_date(ts_lit(as_of)), 1)
    first = cases.select(F.min(F.to_date("created_at"))).scalar()
    return F.when(first <= last_day, F.sequence(first, last_day))


def _backlog(group: list[str]) -> list[Column]:
    upto = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [F.coalesce(F.sum(f"d_{m}").over(upto), F.lit(0)).cast("long").alias(f"{m}_at_end") for m in ("open", "overdue")]


def open_backlog_by_day(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """Open and overdue cases at the end of each UTC day from the first
    creation day to the day before ``as_of``."""
    calendar = cases.sparkSession.range(1).select(F.explode(_backlog_days(cases, as_of)).alias("day"))
    return calendar.join(_backlog_changes(cases), "day", "left").select("day", *_backlog([]))


def officer_backlog_by_day(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """``open_backlog_by_day`` for each assigned officer, with unassigned cases
    as the NULL group. Every group has a row for every day."""
    changes = _backlog_changes(cases, "assigned_officer")
    days = cases.select("assigned_officer").distinct().select("assigned_officer", F.explode(_backlog_days(cases, as_of)).alias("day"))
    # A group without an officer would find no partner in a join.
    rows = days.unionByName(changes, allowMissingColumns=True).groupBy("assigned_officer", "day")
    totals = rows.agg(F.sum("d_open").alias("d_open"), F.sum("d_overdue").alias("d_overdue"))
    return totals.where(F.col("day") < F.to_date(ts_lit(as_of))).select("assigned_officer", "day", *_backlog(["assigned_officer"]))


def time_to_close_by_type(cases: DataFrame) -> DataFrame:
    """Closed cases and mean days to close per exact case type."""
    closed = cases.where(F.col("closed_at").isNotNull())
    return closed.groupBy("case_type").agg(
        F.count(F.lit(1)).alias("closed_cases"),
        round_half_away_tenths(
            F.sum(_closed_micros(F.col("closed_at"), F.col("created_at"))), F.count(F.lit(1))
        ).alias("avg_days_to_close"),
    )


# Age buckets of open cases: (label, smallest age in whole days), in order.
AGE_BUCKETS = (("0-7", 0), ("8-30", 8), ("31-90", 31), ("91+", 91))


def case_aging_buckets(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """Open cases per priority and age bucket (whole days since creation at
    ``as_of``), for backlog-ageing reports."""
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("created_at")) / F.lit(86_400_000_000))
    label = F.lit(AGE_BUCKETS[0][0])
    order = F.lit(0)
    for k, (name, start) in enumerate(AGE_BUCKETS[1:], start=1):
        label = F.when(age >= start, F.lit(name)).otherwise(label)
        order = F.when(age >= start, F.lit(k)).otherwise(order)
    return (
        cases.where(is_open(F.col("status")))
        .groupBy("priority", label.alias("age_bucket"), order.cast("int").alias("bucket_order"))
        .agg(F.count(F.lit(1)).alias("open_cases"))
    )


def sla_compliance_by_priority(cases: DataFrame) -> DataFrame:
    """Closed cases per priority, how many closed by their due date and how
    many after it, and the on-time share of those with a due date."""
    closed = cases.where(F.col("closed_at").isNotNull())
    due = F.col("sla_due_date")
    on_time = F.count(F.when(due.isNotNull() & (F.col("closed_at") <= due), 1))
    late = F.count(F.when(due.isNotNull() & (F.col("closed_at") > due), 1))
    return (
        closed.groupBy("priority")
        .agg(F.count(F.lit(1)).alias("closed_cases"), on_time.alias("on_time"), late.alias("late"))
        .withColumn(
            "on_time_rate",
            F.when((F.col("on_time") + F.col("late")) > 0, F.col("on_time") / (F.col("on_time") + F.col("late"))),
        )
    )
