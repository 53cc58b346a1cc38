"""The caseload dashboard, kept current while commands arrive as a stream.

No batch counts all cases again. The counts lose the old row of each case that a
batch touches and gain its new one. As time passes, open cases also become
overdue without any command. For them, the number of open cases is kept by due
date, and each batch adds those that fell due since the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import is_open, micros_between, ts_lit
from caseworks.operators.caseload import dashboard_of_counts
from caseworks.sources.schemas import COMMAND_LOG
from caseworks.streaming.case_state import COMPACT_EVERY, CaseState
from caseworks.streaming.common import batch_folder, committed_batches, read_stream, run_until_done, trigger_options

COUNTS = "dimension string, label string, n decimal(38,0)"
DUE = "sla_due_date timestamp, n long"
CLOCK = "as_of timestamp, due_base long"


def _entry(dimension: str, label: Column, n: Column) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), label.cast("string").alias("label"), n.cast("decimal(38,0)").alias("n"))


def _counts(rows: DataFrame, as_of: Column) -> DataFrame:
    """All that the dashboard shows, as (dimension, label, n). Each row counts
    ``sign`` times."""
    sign, none = F.col("sign"), F.lit(None)
    opened, closed = is_open(F.col("status")), F.col("closed_at").isNotNull()
    entries = [_entry(column, F.col(column), sign) for column, _ in policy.DIMENSIONS]
    entries += [
        _entry("total", none, sign),
        F.when(opened, _entry("open", none, sign)),
        F.when(opened & (F.col("sla_due_date") < as_of), _entry("sla_breaches", none, sign)),
        F.when(closed, _entry("closed_n", none, sign)),
        F.when(closed, _entry("closed_us", none, sign * micros_between(F.col("closed_at"), F.col("created_at")))),
    ]
    return _added(rows.select(F.inline(F.array_compact(F.array(*entries)))))


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dimension", "label").agg(F.sum("n").cast("decimal(38,0)").alias("n")).where("n <> 0")


class LiveDashboard:
    """Counts and reports under ``out``, next to the cases they belong to."""

    def __init__(self, spark: SparkSession, out: str, cases: DataFrame, notes: DataFrame, compact_every: int = COMPACT_EVERY):
        self.spark, self.out, self.compact_every = spark, out, compact_every
        self.cases = CaseState(spark, f"{out}/state", cases, notes, compact_every)

    def folder(self, part: str, batch_id: int) -> str:
        return batch_folder(f"{self.out}/{part}", batch_id)

    def _write(self, frame: DataFrame, part: str, batch_id: int) -> DataFrame:
        path = self.folder(part, batch_id)
        frame.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def _due(self, last: int, base: int) -> DataFrame:
        """Changes in open cases by due date: a base and the batches after it."""
        parts = [self.folder("due_base", base), *[self.folder("due", b) for b in range(base + 1, last + 1)]]
        return self.spark.read.schema(DUE).parquet(*parts)

    def _start(self) -> tuple[DataFrame, Column, int]:
        """The counts of the snapshot. Its due dates are stored as the first base."""
        rows = self.cases.snapshot_cases.withColumn("sign", F.lit(1))
        as_of = ts_lit(policy.AS_OF)
        return _counts(rows, as_of), as_of, -1

    def _by_due_date(self, rows: DataFrame) -> DataFrame:
        opened = rows.where(is_open(F.col("status")) & F.col("sla_due_date").isNotNull())
        return opened.groupBy("sla_due_date").agg(F.sum("sign").cast("long").alias("n")).where("n <> 0")

    def _store_due(self, due: DataFrame, part: str, batch_id: int) -> None:
        """In order of the dates, so that a later batch can skip most of them."""
        due.orderBy("sla_due_date").write.mode("overwrite").parquet(self.folder(part, batch_id))

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            counts, before, base = self._start()
            self._store_due(self._by_due_date(self.cases.snapshot_cases.withColumn("sign", F.lit(1))), "due_base", -1)
        else:
            counts = self.spark.read.schema(COUNTS).parquet(self.folder("counts", batch_id - 1))
            clock = self.spark.read.schema(CLOCK).parquet(self.folder("clock", batch_id - 1)).first()
            before, base = F.lit(clock["as_of"]), clock["due_base"]
        latest = raw.agg(F.max("ts")).first()[0]
        as_of = F.greatest(before, F.lit(latest).cast("timestamp"))

        old, new = self.cases.apply(raw, batch_id)
        changed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        fell_due = self._due(batch_id - 1, base).where((F.col("sla_due_date") >= before) & (F.col("sla_due_date") < as_of))
        overdue = fell_due.select(F.inline(F.array(_entry("sla_breaches", F.lit(None), F.col("n")))))
        counts = self._write(_added(counts.unionByName(_counts(changed, as_of)).unionByName(overdue)), "counts", batch_id)
        self._store_due(self._by_due_date(changed), "due", batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            ahead = self._due(batch_id, base).where(F.col("sla_due_date") >= as_of)
            ahead = ahead.groupBy("sla_due_date").agg(F.sum("n").cast("long").alias("n")).where("n <> 0")
            self._store_due(ahead, "due_base", batch_id)
            base = batch_id
        self._write(self.spark.range(1).select(as_of.alias("as_of"), F.lit(base).cast("long").alias("due_base")), "clock", batch_id)
        self._write(dashboard_of_counts(counts).coalesce(1), "reports", batch_id)

    def report(self) -> DataFrame:
        """The last report; before any batch, that of the snapshot."""
        done = committed_batches(self.spark, f"{self.out}/reports")
        return self.spark.read.parquet(self.folder("reports", done[-1])) if done else dashboard_of_counts(self._start()[0])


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
    board = LiveDashboard(spark, out, cases, notes, compact_every)
    query = (
        read_stream(spark, source, COMMAND_LOG, files_per_trigger)
        .writeStream.foreachBatch(board.apply)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
    return query, board


def run(
    spark: SparkSession,
    source: str,
    out: str,
    cases: DataFrame,
    notes: DataFrame,
    files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> LiveDashboard:
    """Processes everything available and returns the dashboard."""
    query, board = start(spark, source, out, cases, notes, available_now=True, files_per_trigger=files_per_trigger, compact_every=compact_every)
    run_until_done(query)
    return board
