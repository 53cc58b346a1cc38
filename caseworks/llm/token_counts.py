"""Token counts kept in a digest cache, so that no content is encoded twice.

The cache is a folder of Parquet files with one row for each tokenizer version
and normalised content. A run joins its documents to it, encodes each missing
content once, appends the new counts and reads every count from the cache.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from caseworks.llm.columns import append_columns
from caseworks.llm.word_tokens import word_tokens

_SCHEMA = "tokenizer string, content binary, n_tokens long"


def content_digest(text: Column) -> Column:
    """SHA-256 of the text without outer white space and with one space for
    each inner run: the vocabulary drops white space, so the count is the same."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}+|[\t-\r]", " ")
    return F.unhex(F.sha2(F.trim(spaced), 256))


def read_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``content`` and ``n_tokens`` stored for a tokenizer version; empty for a
    cache that does not exist yet. Contents that two runs appended count once."""
    try:
        stored = spark.read.schema(_SCHEMA).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], _SCHEMA)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, definition: bytes, cache: str, limit: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    ``definition`` is the content of a vocabulary file that ``word_tokens``
    can use; its digest is the version in the cache. Null texts count as empty,
    with no tokens. Repeated rows stay repeated; an empty table gives none.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition).hexdigest()
    texts = docs.select(key, F.col(text).alias("text")).withColumn("content", content_digest(F.col("text")))
    known = read_counts(spark, cache, version)
    # Copies meet in their own tasks first, so a text that fills much of the table costs one row a task.
    missing = texts.groupBy("content").agg(F.first("text").alias("text")).join(known, "content", "left_anti")

    def counter():
        tokens = word_tokens(definition)
        return lambda rows: [(len(ids) // 4,) for ids in tokens.encode(rows)]

    counted = append_columns(missing, "text", "n_tokens long", counter)
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    sizes = texts.select(key, "content", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    # Stored counts leave the join free to split a content that many rows have.
    result = sizes.join(read_counts(spark, cache, version).checkpoint(), "content")
    return result.select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
