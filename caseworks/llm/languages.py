"""Language identification by Bloom filters that answer for all languages at once.

The filter is an array of bit masks with one bit for each language, in as many
64-bit words as the languages need. Adding an
n-gram of a language sets that language's bit in a few hashed places; the masks
at an n-gram's places, combined by AND, name every language that has it. A text
goes to the language that has most of its n-grams, after taking off the hits
that the filter's false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks.llm.columns import append_columns

UNDETERMINED = "und"
TRAINING_TEXTS = 4000
_SHARE = 0.02
_PLACES = 4
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)
_CHUNK = 1 << 20


def ngrams(text: str) -> np.ndarray:
    """The four-byte windows of a text in lower case, with a space around it."""
    data = np.frombuffer(f" {text.lower()}  ".encode(), np.uint8).astype(np.uint32)
    return data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24


@dataclass(frozen=True)
class LanguageFilter:
    """``masks`` has a power of two of rows, each with a word for 64 languages:
    bit ``i % 64`` of word ``i // 64`` belongs to ``languages[i]``."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter with 16 places or more for each n-gram of a language."""
        most = max(map(len, grams.values()), default=1)
        masks = np.zeros((1 << max(10, int(16 * most).bit_length()), max(1, -(-len(grams) // 64))), np.uint64)
        found = cls(sorted(grams), masks)
        for i, language in enumerate(found.languages):
            for places in found._places(grams[language]):
                masks[places, i // 64] |= np.uint64(1 << i % 64)
        return found

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        shift = np.uint32(33 - len(self.masks).bit_length())
        mixed = (grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        for multiplier in _MULTIPLIERS[:_PLACES]:
            yield (mixed ^ mixed >> np.uint32(13)) * multiplier >> shift

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the masks of all languages that have it."""
        found = None
        for places in self._places(grams):
            found = self.masks[places] if found is None else found & self.masks[places]
        return found

    def false_positive_rates(self) -> np.ndarray:
        return (self._counts(self.masks) / len(self.masks)) ** _PLACES

    def _counts(self, masks: np.ndarray) -> np.ndarray:
        """In how many of the masks each language's bit is set."""
        return np.array([np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))], np.int64)

    def shares(self, text: str, rates: np.ndarray) -> np.ndarray:
        """The share of the text's n-grams that each language has, corrected."""
        hits, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(text) or 1, _CHUNK):
            masks = self.containing(ngrams(text[start : start + _CHUNK]))
            hits += self._counts(masks)
            total += len(masks)
        return np.clip((hits / total - rates) / (1 - rates), 0, 1)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = TRAINING_TEXTS) -> LanguageFilter:
    """Learns the n-grams of each language from about ``sample`` whole texts of
    each value of ``lang``, chosen by a hash of the text. An n-gram belongs to
    a language if a fiftieth of its sampled texts have it. Rows with a null
    text or language are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((1024, 1), np.uint64))
    spread = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*(F.when(F.col("lang") == name, min(1.0, sample / size)) for name, size in sizes.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams = np.unique(ngrams(value))
                yield pa.record_batch({"lang": pa.repeat(language, len(grams)), "gram": grams.astype(np.int64)})

    picked = rows.where(spread < share)
    found = picked.select("lang", "text").mapInArrow(count, "lang string, gram long").groupBy("lang", "gram").count()
    texts = picked.groupBy("lang").agg(F.count("*").alias("texts"))
    common = found.join(F.broadcast(texts), "lang").where(F.col("count") >= F.greatest(F.lit(1), _SHARE * F.col("texts")))
    grams = {row["lang"]: row["grams"] for row in common.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()}
    return LanguageFilter.of({language: np.array(values, np.uint32) for language, values in grams.items()})


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the share of n-grams that the language has.

    Null texts, texts without a letter and all texts of an untrained model are
    ``und`` with score 0. Of equally good languages the first by name wins.
    """

    def predictor():
        import regex

        has_letter = regex.compile(r"\p{L}").search
        rates = model.false_positive_rates()

        def predict(row: bytes | None) -> tuple[str, float]:
            value = (row or b"").decode()
            if not model.languages or not has_letter(value):
                return UNDETERMINED, 0.0
            shares = model.shares(value, rates)
            best = int(shares.argmax())
            return model.languages[best], float(shares[best])

        return lambda rows: list(map(predict, rows))

    return append_columns(docs, text, "lang_pred string, score double", predictor)


def held_out(key: Column) -> Column:
    """One row in five, by its key, that training leaves out."""
    return F.crc32(key.cast("string")) % 5 == 0
