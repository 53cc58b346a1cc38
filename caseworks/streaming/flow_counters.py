"""Running request counters over the request stream.

Each batch counts the requests that no earlier batch had and adds them to the
report before it. So a seq delivered again, in a later micro-batch or after a
restart, counts once, and a batch that runs again gives the same report. Each
report is the complete table, written to its own batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.operators import traffic
from caseworks.sources.schemas import REQUESTS
from caseworks.streaming.common import batch_folder, committed_batches, read_stream, run_until_done, trigger_options
from caseworks.streaming.seen_keys import SeenKeys

REPORT_INTERVAL = "15 seconds"
COUNTS = ("total", "ok", "failed", "in_flight")
REPORT = "flow string, total long, ok long, failed long, in_flight long"


class FlowCounters:
    """Reports under ``<out>/reports/batch=<id>`` and the keys counted in them."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.reports, self.seen = spark, f"{out}/reports", SeenKeys(spark, out)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "flow", "http_status")
        report = traffic.flow_counters(self.seen.fresh(rows, batch_id))
        if batch_id:
            report = report.unionByName(self.spark.read.schema(REPORT).parquet(batch_folder(self.reports, batch_id - 1)))
        self.seen.remember(rows, batch_id)
        _added(report).coalesce(1).write.mode("overwrite").parquet(batch_folder(self.reports, batch_id))


def _added(reports: DataFrame) -> DataFrame:
    return reports.groupBy("flow").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def start(
    spark: SparkSession,
    source: str,
    out: str,
    available_now: bool = False,
    interval: str = REPORT_INTERVAL,
    files_per_trigger: int | None = None,
):
    """Starts the counters; reports go to ``<out>/reports/batch=<id>``."""
    return (
        read_stream(spark, source, REQUESTS, files_per_trigger)
        .writeStream.foreachBatch(FlowCounters(spark, out).apply)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def latest_report(spark: SparkSession, out: str) -> DataFrame:
    """The last complete report, with the overall row present even before
    any request arrived."""
    ids = committed_batches(spark, f"{out}/reports")
    if not ids:
        return spark.createDataFrame([(None, 0, 0, 0, 0)], REPORT)
    return spark.read.schema(REPORT).parquet(batch_folder(f"{out}/reports", ids[-1]))


def run(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Processes everything available, then returns the final report."""
    run_until_done(start(spark, source, out, available_now=True, files_per_trigger=files_per_trigger))
    return latest_report(spark, out)

