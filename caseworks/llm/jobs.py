"""Jobs over a folder of Parquet tables, each with an operator's usual settings.

Every job takes ``(spark, location)`` and reads whole tables. Vocabulary files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm import (
    archives,
    byte_pairs,
    languages,
    licences,
    neighbours,
    packing,
    personal_data,
    quality,
    shingle_join,
    token_alignment,
    token_counts,
    url_rules,
    whitening,
)
from caseworks.llm.shipping import ship_package
from caseworks.session import prepare, run_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2

SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    ship_package(spark)
    return prepare(spark).read.parquet(f"{location}/{name}.parquet")


def byte_pair_round_trips(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return byte_pairs.round_trips(_table(spark, location, "documents"), vocabulary(BYTE_RANKS))


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = _table(spark, location, "documents")
    return packing.pack(docs, vocabulary(WORD_VOCABULARY), END_OF_DOCUMENT).drop("ids")


def text_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality signals, the rules' votes and the verdict for all documents."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    run_dir(spark, "quality")  # sets the checkpoint folder if the session has none
    return quality.judge(quality.rate_texts(docs).drop("text").checkpoint())


def token_totals(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of all documents, through a cache that starts empty."""
    cache = run_dir(spark, "token_counts")
    return token_counts.count_tokens(_table(spark, location, "documents"), vocabulary(WORD_VOCABULARY), cache)


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists their records."""
    folder = run_dir(spark, "archives")
    index = archives.write_archives(_table(spark, location, "pages"), folder)
    return archives.read_archives(index, folder).drop("url", "payload")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of all documents, learned from four fifths of them."""
    docs = _table(spark, location, "documents").withColumn("held_out", languages.held_out(F.col("doc_id")))
    model = languages.train(docs.where(~F.col("held_out")))
    return languages.identify(docs.select("doc_id", "text", "held_out"), model).drop("text")


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """The allow or block verdict of all page URLs by the site rules."""
    rows = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in SITE_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {rows} AS rules(host, path, verdict)")
    return url_rules.judge_urls(_table(spark, location, "pages"), rules)


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """The near-copy group of all documents, by 5-word shingles."""
    run_dir(spark, "shingle_join")  # sets the checkpoint folder if the session has none
    return shingle_join.link_similar(_table(spark, location, "documents"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one, among all."""
    run_dir(spark, "neighbours")
    vectors = _table(spark, location, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def licence_notices(spark: SparkSession, location: str) -> DataFrame:
    """The licence notices in all documents, with what speaks for each."""
    docs = _table(spark, location, "documents")
    return licences.scan(docs, licences.LicenceModel(spark))


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two vocabularies match in all documents."""
    folder = run_dir(spark, "token_alignment")
    docs = _table(spark, location, "documents")
    return token_alignment.align_tokens(docs, vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL), folder)


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Where all documents hold personal data, and how much by fixed patterns."""
    run_dir(spark, "personal_data")
    found = personal_data.find_personal_data(_table(spark, location, "documents"))
    counts = [F.size(F.filter("by_pattern", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    spans = [F.sha2(personal_data.as_text(F.col("by_pattern")), 256).alias("base_sha256"), personal_data.as_text(F.col("found")).alias("spans")]
    return found.select("doc_id", *counts, *spans)


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings on their 32 strongest components, each with variance 1."""
    run_dir(spark, "whitening")
    vectors = _table(spark, location, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors))
