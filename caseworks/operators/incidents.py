"""Incidents: periods in which a flow fails or slows down far more than usual.

A score per flow rises with each bad request and sinks with every other one,
never below zero. Between two bad requests it only sinks, so their places in the
flow's order say all about it, and the other requests need only be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks.operators.traffic import is_ok
from caseworks.plans.ordering import number_within, running_max, stable

RISE = 10
ALARM = 100
SLOWDOWN = 4
_FINE_BITS = 16


def _at_rank(counts: DataFrame, value: str, rank: Column) -> DataFrame:
    """Per flow, the ``value`` that holds ``rank`` in ascending order, and the rank inside it."""
    upto = F.sum("count").over(Window.partitionBy("flow").orderBy(value))
    placed = counts.withColumn("_rank", rank).withColumn("_upto", upto)
    held = placed.where("_upto - count < _rank AND _rank <= _upto")
    return held.select("flow", value, (F.col("_rank") - F.col("_upto") + F.col("count")).alias("rank"))


def median_waits(answered: DataFrame) -> DataFrame:
    """Per ``flow``, the exact median of ``wait`` (the lower one of two), from
    counts of coarse values first and then of the values inside one of them.

    Steps that give one row per flow are broadcast: a join that deals requests by
    flow would bring all those of the busiest one to a single task."""
    rows = answered.select("flow", "wait", F.shiftright("wait", _FINE_BITS).alias("coarse"))
    middle = F.expr("(sum(count) OVER (PARTITION BY flow) + 1) div 2")
    coarse = _at_rank(rows.groupBy("flow", "coarse").count(), "coarse", middle)
    fine = rows.join(F.broadcast(coarse), ["flow", "coarse"]).groupBy("flow", "wait", "rank").count()
    return _at_rank(fine, "wait", F.col("rank")).select("flow", F.col("wait").alias("median"))


def detect_incidents(requests: DataFrame) -> DataFrame:
    """One row per incident, from distinct requests; those without an answer are left out.

    A bad request is a failed one (kind ``failures``) or one that took over
    ``SLOWDOWN`` times its flow's median (kind ``slow``). It adds ``RISE`` to the
    score, any other takes off 1. A stretch lasts from a bad request at score 0
    until the score is 0 again, and is an incident if it reaches ``ALARM``. The
    incident ends with the first request at the stretch's highest score.
    """
    answered = requests.where("http_status IS NOT NULL AND finished_at IS NOT NULL")
    wait = F.unix_micros("finished_at") - F.unix_micros("started_at")
    answered = answered.select("flow", "started_at", "seq", "http_status", wait.alias("wait"))
    placed = number_within(answered, ["flow"], ["started_at", "seq"], "place")
    placed = placed.join(F.broadcast(median_waits(answered)), "flow")

    failures = F.when(~is_ok(F.col("http_status")), F.lit("failures"))
    slow = F.when(F.col("wait") > SLOWDOWN * F.col("median"), F.lit("slow"))
    kinds = F.explode(F.array_compact(F.array(failures, slow))).alias("kind")
    bad = stable(placed.select(kinds, "flow", F.col("place").cast("long").alias("place"), "seq", "started_at"))

    group, order = ["kind", "flow"], ["kind", "flow", "place"]
    counted = number_within(bad, group, ["place"], "nth").withColumn("nth", F.col("nth").cast("long"))
    # What the steps before this request add up to. The score is how far that is
    # above its lowest value so far; the groups come in order, so the last one's
    # values are the highest.
    counted = counted.withColumn("sum", RISE * (F.col("nth") - 1) - (F.col("place") - F.col("nth")))
    lowest = running_max(counted, order, {"low": F.struct(*group, (-F.col("sum")).alias("depth"))})
    before = F.col("sum") + F.greatest(F.col("low.depth"), F.lit(0))
    scored = lowest.withColumn("score", before + RISE).drop("low")
    first = F.when(F.col("score") == RISE, F.struct(*order, "nth", "seq", "started_at"))
    stretched = running_max(scored, order, {"first": first})
    peak = F.max(F.struct("score", (-F.col("place")).alias("back"), "nth", "started_at")).alias("peak")
    return stretched.groupBy(*group, "first").agg(peak).where(F.col("peak.score") >= ALARM).select(
        *group,
        F.col("first.seq").alias("first_seq"),
        F.col("first.started_at").alias("started_at"),
        F.col("peak.started_at").alias("ended_at"),
        (-F.col("peak.back") - F.col("first.place") + 1).alias("requests"),
        (F.col("peak.nth") - F.col("first.nth") + 1).alias("bad_requests"),
        F.col("peak.score").alias("peak_score"),
    )
