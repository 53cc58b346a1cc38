"""Turns the documents table into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, location)`` and
returns a DataFrame, which is written as Parquet and read again for the next
step. All but the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm import languages, packing, quality, shingle_join
from caseworks.llm.jobs import END_OF_DOCUMENT, WORD_VOCABULARY, vocabulary
from caseworks.llm.shipping import ship_package
from caseworks.session import prepare, run_dir

MIN_LANGUAGE_SCORE = 0.25
BROADCAST_IDS = 2_000_000


def _apart(docs: DataFrame) -> DataFrame:
    """Each row in one column, so that no name in it meets a computed one."""
    return docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops texts that the quality rules find bad, too short or repetitive.

    Texts are rated once and written beside their votes, which the rules'
    accuracies are learned from before anything is dropped."""
    folder = run_dir(spark, "rated")
    quality.rate_texts(_apart(docs)).select("document", "n_words", "n_repeat_words", "votes").write.parquet(folder)
    return quality.judge(spark.read.parquet(folder)).where("kept").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops texts that resemble none of the languages that ``lang`` names.
    Where no row has a language, nothing is known and all texts stay."""
    model = languages.train(docs)
    if not model.languages:
        return docs
    found = languages.identify(_apart(docs), model)
    return found.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = shingle_join.link_similar(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct().checkpoint()
    others = F.broadcast(others) if others.count() <= BROADCAST_IDS else others
    return docs.join(others, docs["doc_id"] == others["doc_id"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cuts and packs what is left into sequences of token ids."""
    return packing.pack(docs, vocabulary(WORD_VOCABULARY), END_OF_DOCUMENT)


def _ready(stage):
    """A stage that can run by itself: time zone, checkpoint folder and code are set up first."""

    def run_stage(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
        ship_package(prepare(spark))
        run_dir(spark, "corpus")
        return stage(spark, docs, location)

    return run_stage


STAGES = [
    ("quality rules", _ready(keep_good_texts)),
    ("language", _ready(keep_known_languages)),
    ("near duplicates", _ready(keep_one_of_similar)),
    ("packing", _ready(pack_sequences)),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the documents table in ``location``."""
    folder = run_dir(spark, "corpus")
    docs = prepare(spark).read.parquet(f"{location}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
