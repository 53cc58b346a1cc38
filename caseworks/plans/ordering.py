"""Order-dependent computations without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` runs in one task, and a
window partitioned by a hot key runs that key in one task. Both are avoided
here the same way:

1. range-partition the rows on the full ordering (Spark samples the keys, so
   partitions are balanced even when one key holds a third of the rows, as
   long as the ordering ends in a unique column);
2. work inside each partition (row index or running maximum);
3. combine per-partition summaries, one row per partition (and per key), into
   exclusive prefixes, and add them back.

The per-partition summary has at most ``partitions`` rows per key, so the
global variant broadcasts it behind a proven bound.

Range bounds come from a sample, and when the input comes out of a shuffle
its row order, and so the sample, can differ between two evaluations. The
partition id and in-partition index are therefore checkpointed once to the
shared checkpoint folder, and both the summaries and the rows are read from
that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks.session import shared_dir

_PID = "_part"
_LOCAL = "_local"
_ROW_BITS = 33


def _ranged(df: DataFrame, partitions: int | None, *cols: Column) -> DataFrame:
    """Range-partitioned rows. Without an explicit count the partition count
    follows ``spark.sql.shuffle.partitions`` and adaptive execution may merge
    neighbouring ranges, which keeps partition ids in key order."""
    if partitions:
        return df.repartitionByRange(partitions, *cols)
    return df.repartitionByRange(*cols)


def stable(df: DataFrame) -> DataFrame:
    """Materializes ``df`` once in the shared checkpoint folder, so that every
    later use sees the same rows and lineage is cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _sort_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based rank of each row in ``order``.

    ``order`` must end in a unique column so that the numbering is a total
    order; the result is then the same under any partitioning of ``df``.
    """
    cols = _sort_cols(order)
    ranged = (
        _ranged(df, partitions, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        # After the in-partition sort the low 33 bits count rows in order.
        .withColumn(_LOCAL, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1)
    )
    ranged = stable(ranged)
    sizes = ranged.groupBy(_PID).agg(F.max(_LOCAL).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_off") + F.col(_LOCAL))
        .drop(_PID, _LOCAL, "_off")
    )


def number_by_key(df: DataFrame, key: str, name: str = "position", width: int = 1 << 18) -> DataFrame:
    """Adds ``name``: the 1-based rank of each row by ``key``, a unique
    integer column (such as an arrival sequence).

    Rows fall into buckets of ``width`` consecutive key values, so no bucket
    holds more than ``width`` rows whatever the data; ranks are numbered
    within each bucket and offset by the sizes of the buckets before it. The
    buckets are a pure function of the key, so the result is deterministic
    and needs no sample or checkpoint. Sparse keys occupy many buckets, so
    their sizes are summed in blocks of 2^22 buckets first, of which all
    long integers make no more than 2^24.
    """
    # Exact floor division in long arithmetic, negative keys included.
    bucketed = df.withColumn("_bucket", F.expr(f"(`{key}` - pmod(`{key}`, {width})) div {width}"))
    local = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_block", F.shiftright("_bucket", 22))
    inside = Window.partitionBy("_block").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("_block").agg(F.sum("_n").alias("_all"))
    blocks = blocks.select("_block", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_first"))
    placed = sizes.select("_bucket", "_block", F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_in"))
    offsets = placed.join(blocks, "_block").select("_bucket", (F.col("_first") + F.col("_in")).alias("_off"))
    return (
        local.join(offsets, "_bucket")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_off")
    )


def number_within(
    df: DataFrame, keys: list[str], order: list, name: str = "n", partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the 1-based rank of each row in ``order`` within its
    ``keys`` group, splitting hot groups across tasks.

    ``order`` must end in a column unique within the group.
    """
    cols = _sort_cols(order)
    ranged = (
        _ranged(df, partitions, *[F.col(k) for k in keys], *cols)
        .sortWithinPartitions(*[F.col(k) for k in keys], *cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    ranged = stable(ranged)
    # Rows of one group are contiguous within a partition, so the index of
    # the group's first row in the partition turns partition indices into
    # group-local ones.
    starts = ranged.groupBy(_PID, *keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(
        _PID, *keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        ranged.join(offsets, [_PID, *keys])
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop(_PID, "_mid", "_first", "_off")
    )


def running_max(df: DataFrame, order: list, values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Adds one column per ``values`` entry: the maximum of that expression
    over every row at or before the current one in ``order`` (NULLs ignored).

    With ``struct(seq, value)`` expressions this is an as-of lookup: the
    value of the highest-``seq`` row so far in time order.
    """
    cols = _sort_cols(order)
    staged = df.select("*", *[expr.alias(f"_v_{k}") for k, expr in values.items()])
    ranged = stable(_ranged(staged, partitions, *cols).withColumn(_PID, F.spark_partition_id()))
    upto = Window.partitionBy(_PID).orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.max(f"_v_{k}").over(upto).alias(f"_l_{k}") for k in values])
    tops = ranged.groupBy(_PID).agg(*[F.max(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(_PID, *[F.max(f"_t_{k}").over(before).alias(f"_c_{k}") for k in values])
    out = local.join(F.broadcast(carried), _PID)
    for k in values:
        out = out.withColumn(k, F.greatest(F.col(f"_c_{k}"), F.col(f"_l_{k}")))
    drop = [_PID] + [f"_{p}_{k}" for k in values for p in ("v", "l", "c")]
    return out.drop(*drop)


def running_totals(df: DataFrame, key: str, columns: list[str], width: int = 1 << 12) -> DataFrame:
    """Replaces ``columns`` by their sums over every row at or before the
    current one by ``key``, a unique integer column; NULLs count as 0.

    Spans of ``width`` key values are summed on their own and then raised by
    the totals of the spans before them, so only the latter pass one task.
    ``df`` is read twice.
    """
    spanned = df.withColumn("_span", F.expr(f"(`{key}` - pmod(`{key}`, {width})) div {width}"))
    upto = Window.partitionBy("_span").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    totals = spanned.groupBy("_span").agg(*[F.sum(c).alias(c) for c in columns])
    offsets = totals.select("_span", *[F.sum(c).over(before).alias(f"_off_{c}") for c in columns])
    local = spanned.select("*", *[F.sum(c).over(upto).alias(f"_in_{c}") for c in columns]).drop(*columns)
    sums = [(F.coalesce(f"_off_{c}", F.lit(0)) + F.coalesce(f"_in_{c}", F.lit(0))).alias(c) for c in columns]
    return local.join(offsets, "_span").select(*[c for c in df.columns if c not in columns], *sums)


def latest_mark(events: DataFrame, time: str, marks: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the latest of the times in ``marks`` (one timestamp
    column) at or before ``time``; NULL where there is none.

    Every minute with events takes over the last mark before it, and events
    look only at the marks of their own minute.
    """
    line = marks.toDF("_at").where("_at IS NOT NULL").distinct().select(F.col("_at").alias("_t"), "_at")
    minutes = events.select(F.date_trunc("minute", time).alias("_t")).where("_t IS NOT NULL").distinct()
    line = line.unionByName(minutes, allowMissingColumns=True)
    marked = running_max(line, ["_t", F.col("_at").isNull()], {"_last": F.col("_at")})
    known = marked.groupBy(F.date_trunc("minute", "_t").alias("_minute")).agg(F.collect_set("_last").alias("_marks"))
    joined = events.withColumn("_minute", F.date_trunc("minute", time)).join(known, "_minute", "left")
    return joined.withColumn(name, F.array_max(F.filter("_marks", lambda at: at <= F.col(time)))).drop("_minute", "_marks")
