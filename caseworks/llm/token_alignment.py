"""Which tokens of two vocabularies stand for the same text, and how often.

Tokens of both kinds tile the same bytes. Sorted by their starts, with the
running maximum of their ends, they fall apart into groups wherever a start
reaches that maximum: there both vocabularies end a token. Within a group, every
token of one kind is linked with every token of the other.

No token of either vocabulary goes on from a letter or mark into a following
space, so texts are cut there, and each distinct chunk is encoded and aligned
only once for many texts.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseworks.llm.columns import append_columns

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f".[^ ]*(?:(?<=[{_WHITE}]) [^ ]*)*", re.DOTALL)
_ENDS_WHITE = re.compile(f"[{_WHITE}]\\Z")
_ROOM = 300_000
_BROADCAST_ROWS = 2_000_000


def _byte_level() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    ones stand for themselves, the others for letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class _Vocabulary:
    """The bytes of each id, and their number."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)

    def tile(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text


class Aligner:
    """Aligns the tokens of a byte-level ``tokenizers`` vocabulary (A) with those
    of a ``sentencepiece`` model (B), which puts a space before every text."""

    def __init__(self, a: bytes, b: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self._a = Tokenizer.from_buffer(a)
        self._a.encode_special_tokens = True  # their names in a text are ordinary text
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b)
        letters = _byte_level()
        named = sorted((i, piece) for piece, i in self._a.get_vocab(with_added_tokens=True).items())
        self._of_a = _Vocabulary([bytes(letters.get(c, 0) for c in piece) for _, piece in named])
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._of_b = _Vocabulary(
            [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        )
        if any(re.search("[^▁]▁", piece) for piece in pieces) or [i for i, _ in named] != list(range(len(named))):
            raise ValueError("these vocabularies can't be aligned chunk by chunk")
        self._digits = list(map(str, range(max(len(named), len(pieces)))))
        self._known: dict[str, tuple | None] = {}

    def _encode(self, text: str) -> tuple[list[int], list[int]]:
        b = self._b.encode(text[1:]) if len(text) > 1 else [self._b.piece_to_id("▁")]
        return self._a.encode(text, add_special_tokens=False).ids, b

    def _learn(self, chunks: list[str]) -> None:
        """Aligns new chunks, put together to one text."""
        text = "".join(chunks)
        data = text.encode()
        a, b = self._encode(text)
        if not (self._of_a.tile(a, data) and self._of_b.tile(b, data)):
            if len(chunks) == 1:
                self._known[chunks[0]] = None
            else:  # one of them can't be had back from its tokens
                half = len(chunks) // 2
                self._learn(chunks[:half])
                self._learn(chunks[half:])
            return
        ids = np.array(a + b, np.int64)
        side = np.repeat([0, 1], [len(a), len(b)])
        length = np.concatenate([self._of_a.lengths[ids[: len(a)]], self._of_b.lengths[ids[len(a) :]]])
        end = np.concatenate([np.cumsum(length[: len(a)]), np.cumsum(length[len(a) :])])
        start = end - length

        order = np.lexsort((side, start))
        reach = np.maximum.accumulate(end[order])
        breaks = np.concatenate([[True], start[order][1:] >= reach[:-1]])
        group = np.empty(len(ids), np.int64)
        group[order] = np.cumsum(breaks) - 1
        ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        chunk_of = np.searchsorted(ends, start[order][breaks], side="right")  # of each group

        pairs, links, of = _expand(ids, side, group)
        of = chunk_of[of]
        order = np.lexsort((pairs, of))
        pairs, links, of = pairs[order], links[order], of[order]
        told = self._told(ids, side, group, start, chunk_of)
        numbers = np.arange(len(chunks))
        cuts = np.searchsorted(of, np.arange(len(chunks) + 1))
        counts = [np.bincount(chunk_of[group[side == s]], minlength=len(chunks)).tolist() for s in (0, 1)]
        groups = np.bincount(chunk_of, minlength=len(chunks)).tolist()
        for k, chunk in zip(numbers.tolist(), chunks):
            own = slice(cuts[k], cuts[k + 1])
            self._known[chunk] = counts[0][k], counts[1][k], groups[k], told[k], pairs[own].copy(), links[own].copy()

    def _told(self, ids, side, group, start, chunk_of) -> list[str]:
        """The groups of each chunk as text: ``a1,a2|b1;a3|b2``."""
        order = np.lexsort((start, side, group))
        ids, side, group = ids[order], side[order], group[order]
        chunk = chunk_of[group]
        first = lambda values: np.concatenate([[True], values[1:] != values[:-1]])
        new_chunk, new_group, new_side = first(chunk), first(group), first(side)
        mark = np.where(new_chunk, 0, np.where(new_group, 1, np.where(new_side, 2, 3)))
        parts = [("", ";", "|", ",")[m] + self._digits[i] for m, i in zip(mark.tolist(), ids.tolist())]
        cuts = [*np.flatnonzero(new_chunk).tolist(), len(parts)]
        return ["".join(parts[x:y]) for x, y in zip(cuts, cuts[1:])]

    def align(self, texts: Iterable[bytes | None]) -> Iterator[tuple]:
        """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (as text), the
        distinct ``pairs`` of linked ids (A's in the upper 32 bits) and the
        number of ``links`` of each, for every UTF-8 text."""
        cut = [_CHUNKS.findall(" " + text.decode()) if text else [] for text in texts]
        if len(self._known) > _ROOM:
            self._known.clear()
        new = [chunk for chunk in dict.fromkeys(chain.from_iterable(cut)) if chunk not in self._known]
        for chunk in filter(_ENDS_WHITE.search, new):  # would go on in the next one
            self._learn([chunk])
        if rest := [chunk for chunk in new if chunk not in self._known]:
            self._learn(rest)
        for chunks in cut:
            found = [self._known[chunk] for chunk in chunks]
            if not found or None in found:
                yield 0, 0, 0, 0, "", [], []
                continue
            n_a, n_b, n_groups, told, pairs, links = zip(*found)
            pairs, links = np.concatenate(pairs), np.concatenate(links)
            order = np.argsort(pairs, kind="stable")
            pairs = pairs[order]
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            links = np.add.reduceat(links[order], first)
            yield sum(n_a), sum(n_b), sum(n_groups), int(links.sum()), ";".join(told), pairs[first], links


def _expand(ids: np.ndarray, side: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct pair of A and B ids in each group, how often both meet
    there, and the group."""
    kinds = []
    for s in (0, 1):
        distinct, times = np.unique((group[side == s] << 32) | ids[side == s], return_counts=True)
        kinds.append((distinct >> 32, distinct & 0xFFFFFFFF, times))
    (group_a, a, times_a), (group_b, b, times_b) = kinds
    partners = np.bincount(group_b)
    first = np.cumsum(partners) - partners
    each = partners[group_a]
    left = np.repeat(np.arange(len(a)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + first[group_a[left]]
    return (a[left] << 32) | b[right], times_a[left] * times_b[right], group_a[left]


@functools.lru_cache(maxsize=1)
def _aligner(a: bytes, b: bytes) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(a, b)


def align_tokens(docs: DataFrame, a: bytes, b: bytes, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts, groups and links of every text, and how common the links are.

    ``a`` defines a byte-level ``tokenizers`` vocabulary and ``b`` is a
    ``sentencepiece`` model. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count
    tokens, groups and links; ``groups_sha256`` digests the groups as text. An id
    pair's count is the number of rows that hold it linked: ``count_sum`` adds
    these up over all links, and ``n_best`` counts the links whose count is the
    highest of their A id. Texts that are null or empty, or that can't be had back
    from their tokens, have zeros and an empty digest. Keys may be null or
    repeated. The links of all rows are kept in ``folder`` until they are counted.
    """

    def aligned():
        one = _aligner(a, b)

        def rows(texts: list[bytes | None]) -> Iterator[tuple]:
            for *counts, told, pairs, links in one.align(texts):
                yield *counts, told and sha256(told.encode()).hexdigest(), pairs, links

        return rows

    schema = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<int>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    append_columns(rows, "text", schema, aligned).drop("text").write.option("compression", "zstd").parquet(f"{folder}/links")
    rows = docs.sparkSession.read.parquet(f"{folder}/links")

    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count().checkpoint()
    of_a = F.shiftright("pair", 32).alias("a")
    best = counts.groupBy(of_a).agg(F.max("count").alias("most"))
    counts = counts.withColumn("a", of_a).join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best")).checkpoint()
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "links"))).toDF("row", "pair", "links")
    scored = links.join(F.broadcast(counts) if counts.count() <= _BROADCAST_ROWS else counts, "pair")
    sums = scored.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.drop("pairs", "links").join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
