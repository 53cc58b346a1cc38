"""Tagging arriving requests with the latest settings table.

The settings table (four rows, it does not grow) is re-read for every
micro-batch. When a read fails, the batch uses the last copy read
successfully, which is also kept under the output folder so that a restart
has it. The ``seq`` values seen are kept as ranges, and each batch writes its
own folder, so neither a redelivery nor a restart writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseworks.operators.settings import settings_as_of, settings_columns, tag_with_values
from caseworks.sources.schemas import REQUESTS, SETTINGS
from caseworks.streaming.common import batch_folder, committed_batches, read_stream, run_until_done, trigger_options
from caseworks.streaming.seen_keys import SeenKeys


class SettingsTagger:
    def __init__(self, spark: SparkSession, settings_path: str, out: str):
        self.spark, self.settings_path, self.out = spark, settings_path, out
        self.seen = SeenKeys(spark, out)
        self.last_good: list | None = None
        self.failed_reads = 0

    @property
    def kept_copies(self) -> str:
        return f"{self.out}/settings_last_good"

    def _keep(self, rows: list) -> None:
        """Saves changed settings in a folder of their own, so that a crash
        while writing leaves the copy before them whole."""
        if rows != self.last_good:
            number = max(committed_batches(self.spark, self.kept_copies), default=-1) + 1
            copy = self.spark.createDataFrame(rows, SETTINGS).coalesce(1)
            copy.write.mode("overwrite").parquet(batch_folder(self.kept_copies, number))
        self.last_good = rows

    def settings_rows(self) -> list:
        """The current settings rows, or the last good copy when a read fails."""
        self.settings()
        return self.last_good

    def settings(self) -> DataFrame:
        try:
            rows = self.spark.read.schema(SETTINGS).parquet(self.settings_path).collect()
            self._keep(sorted(rows))
        except Exception:
            self.failed_reads += 1
            if self.last_good is None:
                kept = committed_batches(self.spark, self.kept_copies)
                if not kept:
                    raise
                self.last_good = self.spark.read.schema(SETTINGS).parquet(batch_folder(self.kept_copies, kept[-1])).collect()
        return self.spark.createDataFrame(self.last_good, SETTINGS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select("seq", "started_at", "flow", "http_status")
        tagged = settings_columns(tag_with_values(self.seen.fresh(events, batch_id), self.settings_rows()))
        tagged.write.mode("overwrite").parquet(batch_folder(f"{self.out}/tagged", batch_id))
        self.seen.remember(events, batch_id)


def start(
    spark: SparkSession,
    source: str,
    settings_path: str,
    out: str,
    available_now: bool = False,
    interval: str = "10 seconds",
    files_per_trigger: int | None = None,
):
    tagger = SettingsTagger(spark, settings_path, out)
    query = (
        read_stream(spark, source, REQUESTS, files_per_trigger)
        .writeStream.foreachBatch(tagger.apply)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
    return query, tagger


def output(spark: SparkSession, out: str) -> DataFrame:
    folders = [batch_folder(f"{out}/tagged", b) for b in committed_batches(spark, f"{out}/tagged")]
    if not folders:
        return settings_as_of(spark.createDataFrame([], REQUESTS), spark.createDataFrame([], SETTINGS), None)
    return spark.read.parquet(*folders)


def run(spark: SparkSession, source: str, settings_path: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    query, _ = start(spark, source, settings_path, out, available_now=True, files_per_trigger=files_per_trigger)
    run_until_done(query)
    return output(spark, out)
