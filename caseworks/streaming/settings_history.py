"""Tagging requests with the settings of their own time while both requests and
settings updates arrive.

A request is tagged by the updates known when it comes. An update may come after
requests that started later than it. Then the requests from its time on are tagged
again, and those whose tags differ are stored as corrections, which take the place
of the rows first written. Only batches that can hold such requests are read:
each batch notes the latest start so far, and as this never falls, a binary search
finds the first of them.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.operators.settings import counted, settings_as_of
from caseworks.sources import sinks
from caseworks.sources.decoding import decode_setting_patches
from caseworks.sources.schemas import REQUESTS, SETTING_PATCHES
from caseworks.streaming.common import batch_folder, committed_batches, read_stream, run_until_done, trigger_options
from caseworks.streaming.kept_rows import KeptRows
from caseworks.streaming.seen_keys import SeenKeys

EVENT = ["seq", "started_at", "flow", "http_status"]
NEWEST = "newest long"
BEFORE_ALL = -(1 << 63)


class SettingsHistory:
    """Tagged requests under ``out``; ``settings`` is the table that the updates start from."""

    def __init__(self, spark: SparkSession, out: str, settings: DataFrame):
        self.spark, self.out, self.settings = spark, out, settings
        self.seen_requests = SeenKeys(spark, f"{out}/requests")
        self.seen_updates = SeenKeys(spark, f"{out}/updates")
        decoded = decode_setting_patches(spark.createDataFrame([], SETTING_PATCHES))
        self.updates = KeptRows(spark, f"{out}/updates", decoded.schema)

    def folder(self, part: str, batch_id: int) -> str:
        return batch_folder(f"{self.out}/{part}", batch_id)

    def _newest(self, batch_id: int) -> int:
        """The latest start, in microseconds, of all requests up to a batch."""
        if batch_id < 0:
            return BEFORE_ALL
        return self.spark.read.schema(NEWEST).parquet(self.folder("newest", batch_id)).first()["newest"]

    def _current(self, first: int, last: int) -> DataFrame:
        """The rows that these batches wrote, corrected."""
        rows = self.spark.read.parquet(*[self.folder("tagged", b) for b in range(first, last + 1)])
        fixes = [self.folder("corrected", b) for b in range(first, last + 1)]
        fixes = [f for f in fixes if sinks.path_exists(self.spark, f"{f}/_SUCCESS")]
        if not fixes:
            return rows
        versions = self.spark.read.parquet(*fixes)
        latest = versions.groupBy("seq").agg(F.max_by(F.struct(*rows.columns), "_v").alias("_row")).select("_row.*")
        return rows.join(versions.select("seq"), "seq", "left_anti").unionByName(latest)

    def apply(self, requests: DataFrame, patches: DataFrame, batch_id: int) -> None:
        arrived = self.updates.add(decode_setting_patches(self.seen_updates.fresh(patches, batch_id)), batch_id)
        self.seen_updates.remember(arrived, batch_id)
        history = self.updates.rows(batch_id)
        self.updates.settle(counted(history), batch_id)

        events = requests.select(*EVENT)
        tagged = settings_as_of(self.seen_requests.fresh(events, batch_id), self.settings, history, repeated=False)
        tagged.write.mode("overwrite").parquet(self.folder("tagged", batch_id))
        self.seen_requests.remember(events, batch_id)

        since = counted(arrived).agg(F.min(F.unix_micros("ts"))).first()[0]
        before = self._newest(batch_id - 1)
        if since is not None and since <= before:
            first = bisect_left(range(batch_id), since, key=self._newest)
            written = self._current(first, batch_id - 1).where(F.col("started_at") >= F.timestamp_micros(F.lit(since)))
            changed = settings_as_of(written, self.settings, history, repeated=False).subtract(written)
            changed.withColumn("_v", F.lit(batch_id)).write.mode("overwrite").parquet(self.folder("corrected", batch_id))
        newest = events.agg(F.greatest(F.max(F.unix_micros("started_at")), F.lit(before)).alias("newest"))
        newest.write.mode("overwrite").parquet(self.folder("newest", batch_id))

    def apply_mixed(self, batch: DataFrame, batch_id: int) -> None:
        """``apply`` for a batch of both streams, as ``start`` joins them."""
        parts = [batch.where(F.col(part).isNotNull()).select(f"{part}.*") for part in ("request", "patch")]
        self.apply(*parts, batch_id)

    def output(self) -> DataFrame:
        """One row per request received, as tagged by all updates received."""
        last = max(committed_batches(self.spark, f"{self.out}/newest"), default=-1)
        if last < 0:
            return settings_as_of(self.spark.createDataFrame([], REQUESTS), self.settings, None)
        return self._current(0, last)


def start(
    spark: SparkSession,
    requests: str,
    patches: str,
    out: str,
    settings: DataFrame,
    available_now: bool = False,
    interval: str = "10 seconds",
    files_per_trigger: int | None = None,
):
    """Starts one query over the files of both folders, with one checkpoint."""
    history = SettingsHistory(spark, out, settings)
    asked = read_stream(spark, requests, REQUESTS, files_per_trigger).select(F.struct(*EVENT).alias("request"))
    changed = read_stream(spark, patches, SETTING_PATCHES, files_per_trigger).select(F.struct("*").alias("patch"))
    query = (
        asked.unionByName(changed, allowMissingColumns=True)
        .writeStream.foreachBatch(history.apply_mixed)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
    return query, history


def run(
    spark: SparkSession, requests: str, patches: str, out: str, settings: DataFrame, files_per_trigger: int | None = None
) -> SettingsHistory:
    """Processes everything available and returns the tagged requests' folders."""
    query, history = start(spark, requests, patches, out, settings, available_now=True, files_per_trigger=files_per_trigger)
    run_until_done(query)
    return history
