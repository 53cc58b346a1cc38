"""Which keys of a stream have been seen, kept as ranges.

Redelivery has no time limit, so a stream that counts every request once must
remember all of them. Their numbers are nearly consecutive, though, and a few
ranges say the same as one stored key per request. Ranges end at the borders of
blocks of 2^20 keys. So a finished block takes one row, and a batch compares its
keys only with the ranges of their own blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.streaming.common import batch_folder

RANGES = "block long, low long, high long"
BLOCK_BITS = 20


class SeenKeys:
    """Ranges of the integer column ``key``, one version per micro-batch under
    ``out``. A batch that runs again starts from the version before it."""

    def __init__(self, spark: SparkSession, out: str, key: str = "seq"):
        self.spark, self.out, self.key = spark, f"{out}/seen", key

    def ranges(self, batch_id: int) -> DataFrame:
        """What had been seen after a batch; nothing before the first one."""
        if batch_id < 0:
            return self.spark.createDataFrame([], RANGES)
        return self.spark.read.schema(RANGES).parquet(batch_folder(self.out, batch_id))

    def fresh(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows whose key no earlier batch had, each once."""
        known = self.ranges(batch_id - 1)
        key = F.col(self.key)
        inside = (F.shiftright(key, BLOCK_BITS) == F.col("block")) & key.between(F.col("low"), F.col("high"))
        return rows.distinct().join(known, inside, "left_anti")

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Adds the keys of ``rows``, known or not, to the ranges."""
        key = F.col(self.key)
        new = rows.where(key.isNotNull()).select(F.shiftright(key, BLOCK_BITS).alias("block"), key.alias("low"), key.alias("high")).distinct()
        before = Window.partitionBy("block").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
        so_far = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        apart = F.coalesce(F.col("low") > F.max("high").over(before) + 1, F.lit(True))
        parts = self.ranges(batch_id - 1).unionByName(new).withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(so_far))
        merged = parts.groupBy("block", "part").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("part")
        merged.repartition(1).write.mode("overwrite").parquet(batch_folder(self.out, batch_id))
