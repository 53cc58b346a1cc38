"""Keeping cases and notes current while commands arrive as a stream.

The cases table is kept merge-on-read: a base table plus, per micro-batch, a
delta holding only the cases that batch created or touched. Each micro-batch:

* decodes its commands and drops repeated rows;
* sends commands whose seq is at or below the highest seq of an earlier batch
  to rejects as ``out_of_order``;
* reads the current rows of just the cases its commands target (base and
  deltas, latest version per id) and runs the batch replay on them. The base
  is stored by ranges of ids, and only the targeted ranges are read. A case
  id that is not among them does not exist yet: cases are never deleted and
  new ids are consecutive after the largest, which the meta table keeps;
* writes the delta, the notes it appends, its rejects and a one-row meta
  table (highest seq, case id and note id, and the latest base) under ``batch=<id>`` folders.

The first batch writes the base. Every ``compact_every``-th after it writes those ranges of
the base anew that deltas have changed, and a layout that says which batch wrote each range,
so a batch never reads more than that many deltas. Batch ids are consecutive,
so a batch opens the folders it needs without listing the earlier ones. The streaming checkpoint
gives a batch id the same input on a re-run, and a re-run reads the state of
the batches before it and overwrites only its own folders, so no command is
applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caseworks.operators.workflow import Replay
from caseworks.sources.decoding import decode_commands
from caseworks.sources.schemas import CASE_COLUMNS, CASES, COMMAND_LOG, NOTE_COLUMNS
from caseworks.streaming.common import batch_folder, committed_batches, read_stream, run_until_done, trigger_options

META = "seq long, max_case_id long, max_note_id long, base long"
DELTA = StructType([*CASES.fields, StructField("_v", LongType(), True)])
LAYOUT = "range long, batch long"
COMPACT_EVERY = 20
RANGE_BITS = 20  # about a million cases, or 100 MB, in a range


def id_range(case_id: str) -> Column:
    return F.shiftright(case_id, RANGE_BITS)


class CaseState:
    """Folders of the streaming state under ``out``."""

    def __init__(self, spark: SparkSession, out: str, cases: DataFrame, notes: DataFrame, compact_every: int = COMPACT_EVERY):
        self.spark, self.out = spark, out
        self.snapshot_cases, self.snapshot_notes = cases.select(*CASE_COLUMNS), notes
        self.compact_every = compact_every

    def folder(self, part: str, batch_id: int) -> str:
        return batch_folder(f"{self.out}/{part}", batch_id)

    def committed(self) -> list[int]:
        return committed_batches(self.spark, f"{self.out}/meta")

    def _cases_as_of(self, last: int, base: int, ranges: list[int] | None = None) -> DataFrame:
        """The base of batch ``base`` (-1 for the snapshot) and the deltas after
        it up to batch ``last``, tagged with their batch id. With ``ranges``,
        only those id ranges of the base."""
        rows = self.snapshot_cases
        if base >= 0:
            layout = self._layout(base)
            wanted = layout if ranges is None else layout.keys() & set(ranges)
            paths = [f"{self.folder('base', layout[r])}/_range={r}" for r in sorted(wanted)]
            rows = self.spark.read.schema(CASES).parquet(*paths) if paths else self.spark.createDataFrame([], CASES)
        parts = rows.withColumn("_v", F.lit(base).cast("long"))
        deltas = [self.folder("cases", b) for b in range(base + 1, last + 1)]
        return parts.unionByName(self.spark.read.schema(DELTA).parquet(*deltas)) if deltas else parts

    def _layout(self, base: int) -> dict[int, int]:
        """Which batch wrote each range of a base: one entry for a million cases."""
        if base < 0:
            return {}
        return {row["range"]: row["batch"] for row in self.spark.read.schema(LAYOUT).parquet(self.folder("layout", base)).collect()}

    def _compact(self, batch_id: int, base: int) -> None:
        """Merges the deltas since ``base`` into the ranges that they change."""
        changed = None  # the snapshot isn't stored by ranges yet
        if base >= 0:
            deltas = self.spark.read.schema(DELTA).parquet(*[self.folder("cases", b) for b in range(base + 1, batch_id + 1)])
            changed = [row["range"] for row in deltas.select(id_range("id").alias("range")).distinct().collect()]
        rows = self._latest(self._cases_as_of(batch_id, base, changed)).withColumn("_range", id_range("id"))
        rows.hint("rebalance", "_range").write.mode("overwrite").partitionBy("_range").parquet(self.folder("base", batch_id))
        written = changed
        if written is None:
            written = [row["range"] for row in self._cases_as_of(batch_id, base).select(id_range("id").alias("range")).distinct().collect()]
        layout = self._layout(base) | {r: batch_id for r in written}
        self.spark.createDataFrame(sorted(layout.items()), LAYOUT).coalesce(1).write.mode("overwrite").parquet(self.folder("layout", batch_id))

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        latest = versions.groupBy("id").agg(F.max_by(F.struct(*CASE_COLUMNS), "_v").alias("_row"))
        return latest.select("_row.*")

    def meta(self, last: int) -> dict:
        """What batch ``last`` left behind; -1 stands for the snapshot."""
        if last < 0:
            cases = self.snapshot_cases.agg(F.max("id").alias("m")).collect()[0]["m"]
            notes = self.snapshot_notes.agg(F.max("id").alias("m")).collect()[0]["m"]
            return {"seq": None, "max_case_id": cases or 0, "max_note_id": notes or 0, "base": -1}
        return self.spark.read.schema(META).parquet(self.folder("meta", last)).collect()[0].asDict()

    def apply(self, raw: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Applies a batch; returns the rows of its cases before and after it."""
        meta = self.meta(batch_id - 1)
        base = meta["base"]
        commands = decode_commands(raw.distinct())
        last_seq = meta["seq"]
        if last_seq is None:
            fresh, late = commands, commands.where(F.lit(False))
        else:
            fresh = commands.where(F.col("seq") > F.lit(last_seq))
            late = commands.where(F.col("seq") <= F.lit(last_seq))
        targets = fresh.where(F.col("case_id").isNotNull()).select(F.col("case_id").alias("id")).distinct()
        # Filtered before the versions of a case are merged.
        ranges = [row["_range"] for row in targets.select(id_range("id").alias("_range")).distinct().collect()] if base >= 0 else None
        touched = self._latest(self._cases_as_of(batch_id - 1, base, ranges).join(targets, "id", "left_semi"))
        replay = Replay(
            touched,
            None,
            fresh,
            max_case_id=F.lit(meta["max_case_id"]).cast("long"),
            max_note_id=F.lit(meta["max_note_id"]).cast("long"),
        )
        replay.result_cases.withColumn("_v", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            self.folder("cases", batch_id)
        )
        replay.appended_notes.select(*NOTE_COLUMNS).write.mode("overwrite").parquet(self.folder("notes", batch_id))
        rejects = replay.rejects.unionByName(late.select("seq", "op", F.lit("out_of_order").alias("reason")))
        rejects.write.mode("overwrite").parquet(self.folder("rejects", batch_id))
        delta = self.spark.read.schema(DELTA).parquet(self.folder("cases", batch_id))
        notes = self.spark.read.parquet(self.folder("notes", batch_id))
        top = commands.agg(F.max("seq")).collect()[0][0]
        ids = delta.agg(F.max("id")).collect()[0][0]
        note_top = notes.agg(F.max("id")).collect()[0][0]
        seen = [x for x in (top, last_seq) if x is not None]
        if batch_id % self.compact_every == 0:
            self._compact(batch_id, base)
            base = batch_id
        row = (
            max(seen) if seen else None,
            max(ids, meta["max_case_id"]) if ids is not None else meta["max_case_id"],
            note_top if note_top is not None else meta["max_note_id"],
            base,
        )
        self.spark.createDataFrame([row], META).coalesce(1).write.mode("overwrite").parquet(self.folder("meta", batch_id))
        return touched, delta.drop("_v")

    def current_cases(self) -> DataFrame:
        last = max(self.committed(), default=-1)
        return self._latest(self._cases_as_of(last, self.meta(last)["base"]))

    def all_notes(self) -> DataFrame:
        appended = [self.folder("notes", b) for b in self.committed()]
        if not appended:
            return self.snapshot_notes
        return self.snapshot_notes.select(*NOTE_COLUMNS).unionByName(self.spark.read.parquet(*appended).select(*NOTE_COLUMNS))

    def rejects(self) -> DataFrame:
        done = [self.folder("rejects", b) for b in self.committed()]
        return self.spark.read.parquet(*done) if done else self.spark.createDataFrame([], "seq long, op string, reason string")


def start(
    spark: SparkSession,
    source: str,
    out: str,
    cases: DataFrame,
    notes: DataFrame,
    available_now: bool = False,
    interval: str = "10 seconds",
    files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Starts the stream of ``command_log`` files under ``source``."""
    state = CaseState(spark, out, cases, notes, compact_every)
    return (
        read_stream(spark, source, COMMAND_LOG, files_per_trigger)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def run(
    spark: SparkSession,
    source: str,
    out: str,
    cases: DataFrame,
    notes: DataFrame,
    files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> CaseState:
    """Processes everything available and returns the state folders."""
    run_until_done(
        start(spark, source, out, cases, notes, available_now=True, files_per_trigger=files_per_trigger, compact_every=compact_every)
    )
    return CaseState(spark, out, cases, notes, compact_every)
