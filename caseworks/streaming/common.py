"""Stream sources, batch folders and run helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseworks.sources import sinks

def stream_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders. A single file is read through a glob
    that matches only that file, so its folder serves as the base path."""
    if path.endswith("/") or sinks.is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders under ``root`` that finished writing."""
    ids = []
    for name in sinks.list_dirs(spark, root):
        if name.startswith("batch=") and sinks.path_exists(spark, f"{root}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Waits for an ``availableNow`` query and re-raises its failure."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def trigger_options(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}
