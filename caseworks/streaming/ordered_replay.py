"""Keeping cases and notes current from commands that arrive out of order.

Commands are numbered from 1. One waits until all lower numbers have come, so
that a status change never overtakes the one before it. A lost command must not
hold up the others for ever: once the latest time received is more than
``max_wait`` past a waiting command's own, its turn has come, and all waiting
commands of lower number go with it.

The cases have a ``CaseState``, which gets the commands whose turn has come, in
order. It refuses one that first arrives after a higher number had its turn, as
``out_of_order``. Numbers seen are kept as ranges, and the first gap in these says
how far the log is complete. Copies of a command that arrive again are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.sources.schemas import COMMAND_LOG
from caseworks.streaming.case_state import CaseState
from caseworks.streaming.common import batch_folder, committed_batches, read_stream, run_until_done, trigger_options
from caseworks.streaming.kept_rows import KeptRows
from caseworks.streaming.seen_keys import SeenKeys

MAX_WAIT = dt.timedelta(days=8)
CLOCK = "latest long, ended boolean"
NO_TURN = -(1 << 63)


class OrderedReplay:
    """Waiting commands under ``out``, and in ``cases`` the state they lead to."""

    def __init__(self, spark: SparkSession, out: str, cases: DataFrame, notes: DataFrame, max_wait: dt.timedelta = MAX_WAIT):
        self.spark, self.out = spark, out
        self.max_wait = max_wait // dt.timedelta(microseconds=1)
        self.cases = CaseState(spark, f"{out}/state", cases, notes)
        self.seen = SeenKeys(spark, out)
        self.kept = KeptRows(spark, f"{out}/commands", COMMAND_LOG)

    def _clock(self, batch_id: int):
        return self.spark.read.schema(CLOCK).parquet(batch_folder(f"{self.out}/clock", batch_id)).first()

    def _complete(self, batch_id: int) -> int:
        """The number up to which every command has come; 0 if the first is missing."""
        ranges = self.seen.ranges(batch_id)
        ends = ranges.where("high > 0").select("high").unionByName(self.spark.range(1).select(F.col("id").alias("high")))
        continued = ranges.select((F.greatest("low", F.lit(1)) - 1).alias("high"))
        return ends.join(continued, "high", "left_anti").agg(F.min("high")).first()[0]

    def apply(self, raw: DataFrame, batch_id: int, ended: bool = False) -> None:
        """Takes in a batch and applies all commands whose turn has come; with
        ``ended``, those are all that wait."""
        turn = self.cases.meta(batch_id - 1)["seq"]
        turn = NO_TURN if turn is None else turn
        new = self.kept.add(self.seen.fresh(raw, batch_id), batch_id)
        self.seen.remember(new, batch_id)
        waiting = self.kept.rows(batch_id).where(F.col("seq") > turn)

        times = [new.agg(F.max(F.unix_micros("ts"))).first()[0], self._clock(batch_id - 1)["latest"] if batch_id else None]
        latest = max((t for t in times if t is not None), default=None)
        tired = waiting
        if not ended:
            tired = waiting.where(F.col("ts") < F.timestamp_micros(F.lit(latest).cast("long") - self.max_wait))
        upto = max(turn, self._complete(batch_id), tired.agg(F.coalesce(F.max("seq"), F.lit(turn))).first()[0])

        due, late = waiting.where(F.col("seq") <= upto), new.where(F.col("seq") <= turn)
        self.cases.apply(due.unionByName(late), batch_id)
        self.kept.settle(waiting.where(F.col("seq") > upto), batch_id)
        clock = self.spark.createDataFrame([(latest, ended)], CLOCK)
        clock.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{self.out}/clock", batch_id))

    def waiting(self) -> DataFrame:
        """The commands that have come but wait for others."""
        last = max(committed_batches(self.spark, f"{self.out}/clock"), default=-1)
        if last < 0:
            return self.spark.createDataFrame([], COMMAND_LOG)
        turn = self.cases.meta(last)["seq"]
        return self.kept.rows(last).where(F.col("seq") > (NO_TURN if turn is None else turn))

    def finish(self) -> None:
        """Applies all waiting commands, as no more will come. A stream that
        goes on after all takes this back with its next batch."""
        last = max(committed_batches(self.spark, f"{self.out}/clock"), default=-1)
        if last >= 0 and not self._clock(last)["ended"]:
            self.apply(self.spark.createDataFrame([], COMMAND_LOG), last + 1, ended=True)


def start(
    spark: SparkSession,
    source: str,
    out: str,
    cases: DataFrame,
    notes: DataFrame,
    available_now: bool = False,
    interval: str = "10 seconds",
    files_per_trigger: int | None = None,
    max_wait: dt.timedelta = MAX_WAIT,
):
    """Starts the stream of ``command_log`` files under ``source``."""
    replay = OrderedReplay(spark, out, cases, notes, max_wait)
    query = (
        read_stream(spark, source, COMMAND_LOG, files_per_trigger)
        .writeStream.foreachBatch(lambda rows, batch_id: replay.apply(rows, batch_id))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
    return query, replay


def run(
    spark: SparkSession,
    source: str,
    out: str,
    cases: DataFrame,
    notes: DataFrame,
    files_per_trigger: int | None = None,
    max_wait: dt.timedelta = MAX_WAIT,
) -> OrderedReplay:
    """Processes everything available. Commands may still wait after it: call
    ``finish`` when no more will come."""
    query, replay = start(spark, source, out, cases, notes, available_now=True, files_per_trigger=files_per_trigger, max_wait=max_wait)
    run_until_done(query)
    return replay
