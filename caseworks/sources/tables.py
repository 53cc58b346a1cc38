"""Reading the stored tables with declared schemas.

``read_raw`` returns the rows as stored; ``read_distinct`` drops redelivered
copies. Rows that share a key are exact copies, so a distinct over the
columns a job needs (key included) keeps one row per key. Projecting first
lets the scan read only those columns, and the distinct runs as a hash
aggregate that combines map-side before the exchange.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caseworks.sources.schemas import TABLES


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location`` (a folder of ``<name>.parquet``)."""
    return os.path.join(location, f"{name}.parquet")


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Table ``name`` with its declared schema, every stored row kept."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def distinct_rows(df: DataFrame, key: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per key: copies are identical, so a row distinct suffices.
    With ``columns``, only those (and the key) are kept and read."""
    if columns:
        keep = list(dict.fromkeys(([key] if key else []) + list(columns)))
        df = df.select(*keep)
    return df.distinct()


def read_distinct(spark: SparkSession, location: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` with redelivered copies dropped, optionally narrowed to
    ``columns`` (the key is always kept)."""
    _, key = TABLES[name]
    return distinct_rows(read_raw(spark, location, name), key, columns)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Several distinct tables at once, in the order named."""
    return [read_distinct(spark, location, n) for n in names]


def scan_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The distinct case and note tables of a snapshot folder."""
    return read_distinct(spark, location, "cases"), read_distinct(spark, location, "case_notes")


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    lower_id: int,
    upper_id: int,
    partitions: int,
) -> DataFrame:
    """A table from a live database, read in ``partitions`` parallel id
    ranges and cast to the declared schema. The JDBC driver for the database
    must be on the cluster's class path."""
    schema, key = TABLES[name]
    df = spark.read.jdbc(
        url,
        name,
        column=key,
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=partitions,
        properties=properties,
    )
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
