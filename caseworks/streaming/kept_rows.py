"""Rows that later micro-batches of a stream still need.

Each batch adds a folder of its own. Every ``EVERY``-th one also stores all rows
that are still needed in one place, so a batch opens few folders however long the
stream runs. A batch that runs again overwrites only what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseworks.streaming.common import batch_folder

EVERY = 20  # the same for as long as a stream's folder is in use


class KeptRows:
    def __init__(self, spark: SparkSession, out: str, schema):
        self.spark, self.out, self.schema = spark, out, schema

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stores the rows that a batch brings and returns them as stored."""
        folder = batch_folder(f"{self.out}/new", batch_id)
        rows.write.mode("overwrite").parquet(folder)
        return self._read(folder)

    def rows(self, batch_id: int) -> DataFrame:
        """All rows up to a batch that were needed when last stored together."""
        together = (batch_id - 1) // EVERY * EVERY
        older = [batch_folder(f"{self.out}/together", together)] if together >= 0 else []
        first = together + 1 if older else 0
        return self._read(*older, *[batch_folder(f"{self.out}/new", b) for b in range(first, batch_id + 1)])

    def settle(self, needed: DataFrame, batch_id: int) -> None:
        """Ends a batch; later ones need only the rows in ``needed`` of those so far."""
        if batch_id % EVERY == 0:
            needed.write.mode("overwrite").parquet(batch_folder(f"{self.out}/together", batch_id))
