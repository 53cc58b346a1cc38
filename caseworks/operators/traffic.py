"""Request telemetry: counters, hot cases, failure rates, latency
percentiles and distinct cases touched.

Every measure is a grouped aggregate, combined map-side before the shuffle,
so the hot case that draws a tenth of the traffic costs one partial row per
task. Percentiles and distinct counts use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks.plans.ordering import running_totals, stable


def is_ok(status: Column) -> Column:
    return (status >= 200) & (status <= 299)


def _counters() -> list[Column]:
    status = F.col("http_status")
    return [
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(is_ok(status), 1)).alias("ok"),
        F.count(F.when(status.isNotNull() & ~is_ok(status), 1)).alias("failed"),
        F.count(F.when(status.isNull(), 1)).alias("in_flight"),
    ]


def flow_counters(requests: DataFrame) -> DataFrame:
    """Total, ok, failed and in-flight requests per flow, plus the overall
    row (flow NULL), which is present with zeros on empty input."""
    per_flow = requests.groupBy("flow").agg(*_counters())
    overall = per_flow.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("total", "ok", "failed", "in_flight")]
    ).select(F.lit(None).cast("string").alias("flow"), "*")
    return per_flow.unionByName(overall)


def report_ticks(requests: DataFrame, seconds: int = 15) -> DataFrame:
    """The load client's status reports, rebuilt from distinct requests: one row
    for every ``seconds``, from the first start to the last start or answer, with
    the running ``total``, ``ok`` and ``failed`` and the requests ``in_flight``.

    Starts and answers are first summed per tick, so what follows depends on
    the time span alone. An answer counts no earlier than its request's start.
    """
    status, width = F.col("http_status"), seconds * 1_000_000

    def tick(time: Column) -> Column:
        """The number of the tick at or after ``time``, in whole numbers."""
        micros = F.unix_micros(time)
        return F.call_function("div", micros + F.pmod(-micros, F.lit(width)), F.lit(width))

    def event(time: Column, total: Column, ok: Column, failed: Column) -> Column:
        return F.struct(tick(time).alias("tick"), total.alias("total"), ok.alias("ok"), failed.alias("failed"))

    zero, one = F.lit(0), F.lit(1)
    answer = event(F.greatest("started_at", "finished_at"), zero, is_ok(status).cast("int"), (~is_ok(status)).cast("int"))
    events = requests.select(F.explode(F.array(event(F.col("started_at"), one, zero, zero), F.when(status.isNotNull(), answer))).alias("e"))
    counts = ["total", "ok", "failed"]
    changes = stable(events.where("e.tick IS NOT NULL").groupBy("e.tick").agg(*[F.sum(f"e.{c}").alias(c) for c in counts]))
    first, last = changes.agg(F.min("tick"), F.max("tick")).first()
    ticks = requests.sparkSession.range(first or 0, 0 if last is None else last + 1).toDF("tick")
    totals = running_totals(ticks.join(changes, "tick", "left"), "tick", counts)
    in_flight = F.col("total") - F.col("ok") - F.col("failed")
    return totals.select(F.timestamp_micros(F.col("tick") * width).alias("tick"), in_flight.alias("in_flight"), *counts)


def hot_cases_top_k(requests: DataFrame, k: int = 20) -> DataFrame:
    """Cases ranked by request count, keeping every case whose rank (1 +
    cases with strictly more requests) is at most ``k``.

    The per-case counts feed a distributed top-k; its k-th count is the cut,
    and ranks come from a histogram of the at most ``k`` distinct counts at
    or above the cut, so no step gathers the per-case table in one task.
    """
    status = F.col("http_status")
    per_case = requests.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.isNotNull() & ~is_ok(status), 1)).alias("failed"),
    )
    cut = per_case.orderBy(F.col("requests").desc()).limit(k).select(F.min("requests")).scalar()
    top = per_case.where(F.col("requests") >= cut)
    hist = top.groupBy("requests").agg(F.count(F.lit(1)).alias("_cases"))
    above = Window.orderBy(F.col("requests").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("requests", (F.coalesce(F.sum("_cases").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return top.join(F.broadcast(ranks), "requests").where(F.col("rank") <= k).select("case_id", "requests", "failed", "rank")


def error_rate_by_minute(requests: DataFrame) -> DataFrame:
    """Finished requests, failures and failure rate per flow and minute."""
    done = requests.where(F.col("http_status").isNotNull())
    return (
        done.groupBy("flow", F.date_trunc("minute", F.col("started_at")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("total"), F.count(F.when(~is_ok(F.col("http_status")), 1)).alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("total"))
    )


def request_latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact request count and approximate p50, p95 and p99 latency in
    milliseconds per flow (rank error about ``1 / accuracy`` of the count)."""
    done = requests.where(F.col("finished_at").isNotNull())
    latency = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1000.0)
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    return done.groupBy("flow").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "flow", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def distinct_cases_touched(requests: DataFrame, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Requests and distinct cases per flow and UTC day.

    Large groups use a HyperLogLog estimate (relative error about ``rsd``);
    groups whose estimate is small are recounted exactly, so counts below
    ``exact_below`` are exact.
    """
    keyed = requests.where(F.col("case_id").isNotNull()).select("flow", F.to_date("started_at").alias("day"), "case_id")
    approx = keyed.groupBy("flow", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("case_id", rsd).alias("_approx")
    )
    # An estimate this far above the threshold cannot hide a true count below it.
    small = approx.where(F.col("_approx") < F.lit(int(exact_below * 1.2) + 10)).select("flow", "day")
    exact = (
        keyed.join(small, ["flow", "day"], "left_semi")
        .distinct()
        .groupBy("flow", "day")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return approx.join(exact, ["flow", "day"], "left").select(
        "flow", "day", "requests", F.coalesce(F.col("_exact"), F.col("_approx")).cast("long").alias("cases")
    )
