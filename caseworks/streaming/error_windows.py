"""Per-minute failure counts by flow on event time, with a watermark.

The watermark is the highest ``started_at`` seen in earlier micro-batches
minus the delay. A row below it when it arrives is dropped and counted in a
side output. Spark's own watermark filters late rows against the watermark
of the batch before the previous one, one batch later than this rule, so the
rule is applied in the batch function. The state between batches is small
and bounded by the delay:

* ``open``: partial (total, failed) counts of the minutes not yet emitted;
* ``seen``: seqs already counted whose rows could still arrive on time;
* ``meta``: the highest start time seen.

A minute is emitted once the watermark passes its end; when the input ends,
the minutes still open are emitted too. Every batch writes its own folders,
and a re-run batch reads the state of the batch before it, so a restart
counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.sources.schemas import REQUESTS
from caseworks.streaming.common import batch_folder, committed_batches, read_stream, run_until_done, trigger_options

DELAY_SECONDS = 600
COLUMNS = ["flow", "minute", "total", "failed", "failure_rate"]
OPEN = "flow string, minute timestamp, total long, failed long"
SEEN = "seq long, started_at timestamp"
META = "top timestamp"


class ErrorWindows:
    def __init__(self, spark: SparkSession, out: str, delay_seconds: int = DELAY_SECONDS):
        self.spark, self.out, self.delay = spark, out, delay_seconds

    def folder(self, part: str, batch_id: int) -> str:
        return batch_folder(f"{self.out}/{part}", batch_id)

    def _state(self, batch_id: int):
        last = batch_id - 1  # batch ids are consecutive
        if last < 0:
            empty = self.spark.createDataFrame
            return empty([], OPEN), empty([], SEEN), None
        read = self.spark.read
        top = read.parquet(self.folder("meta", last)).collect()[0]["top"]
        return read.schema(OPEN).parquet(self.folder("open", last)), read.schema(SEEN).parquet(self.folder("seen", last)), top

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        open_counts, seen, top = self._state(batch_id)
        rows = batch.distinct()
        if top is not None:
            watermark = F.timestamp_micros(F.lit(int(top.timestamp() * 1_000_000) - self.delay * 1_000_000))
            is_late = F.col("started_at") < watermark
        else:
            is_late = F.lit(False)
        marked = rows.withColumn("_late", is_late)
        late = marked.where(F.col("_late"))
        self.spark.createDataFrame([(batch_id, late.count())], "batch_id long, late_rows long").coalesce(1).write.mode(
            "overwrite"
        ).parquet(self.folder("late_rows", batch_id))
        fresh = marked.where(~F.col("_late")).drop("_late").dropDuplicates(["seq"]).join(seen, "seq", "left_anti")

        batch_top = rows.agg(F.max("started_at")).collect()[0][0]
        new_top = max(t for t in (top, batch_top) if t is not None) if (top or batch_top) else None
        status = F.col("http_status")
        added = (
            fresh.where(status.isNotNull())
            .groupBy("flow", F.date_trunc("minute", F.col("started_at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("total"), F.count(F.when((status < 200) | (status > 299), 1)).alias("failed"))
        )
        merged = (
            open_counts.unionByName(added)
            .groupBy("flow", "minute")
            .agg(F.sum("total").cast("long").alias("total"), F.sum("failed").cast("long").alias("failed"))
        )
        if new_top is not None:
            horizon = int(new_top.timestamp() * 1_000_000) - self.delay * 1_000_000
            closes = (F.unix_micros("minute") + F.lit(60_000_000)) <= F.lit(horizon)
            keeps = F.unix_micros("started_at") >= F.lit(horizon)
        else:
            closes, keeps = F.lit(False), F.lit(True)
        merged = merged.withColumn("_closed", closes)
        merged.where(F.col("_closed")).drop("_closed").withColumn(
            "failure_rate", F.col("failed") / F.col("total")
        ).write.mode("overwrite").parquet(self.folder("minutes", batch_id))
        merged.where(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(self.folder("open", batch_id))
        seen.unionByName(fresh.select("seq", "started_at")).where(keeps).write.mode("overwrite").parquet(
            self.folder("seen", batch_id)
        )
        self.spark.createDataFrame([(new_top,)], META).coalesce(1).write.mode("overwrite").parquet(
            self.folder("meta", batch_id)
        )

    def output(self) -> DataFrame:
        """Emitted minutes plus the minutes still open."""
        done = committed_batches(self.spark, f"{self.out}/meta")
        if not done:
            return self.spark.createDataFrame([], OPEN).withColumn("failure_rate", F.lit(None).cast("double"))
        emitted = self.spark.read.parquet(*[self.folder("minutes", b) for b in done]).select(*COLUMNS)
        still_open = self.spark.read.schema(OPEN).parquet(self.folder("open", done[-1]))
        return emitted.unionByName(still_open.withColumn("failure_rate", F.col("failed") / F.col("total")))

    def late_rows(self) -> DataFrame:
        done = committed_batches(self.spark, f"{self.out}/meta")
        return self.spark.read.parquet(*[self.folder("late_rows", b) for b in done])


def start(
    spark: SparkSession,
    source: str,
    out: str,
    delay_seconds: int = DELAY_SECONDS,
    available_now: bool = False,
    interval: str = "10 seconds",
    files_per_trigger: int | None = None,
):
    windows = ErrorWindows(spark, out, delay_seconds)
    query = (
        read_stream(spark, source, REQUESTS, files_per_trigger)
        .writeStream.foreachBatch(windows.apply)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
    return query, windows


def run(
    spark: SparkSession, source: str, out: str, delay_seconds: int = DELAY_SECONDS, files_per_trigger: int | None = None
) -> DataFrame:
    query, windows = start(spark, source, out, delay_seconds, available_now=True, files_per_trigger=files_per_trigger)
    run_until_done(query)
    return windows.output()
