"""Order-preserving packing of documents into fixed-size token sequences.

Documents stay in the order of their partition. Sequences end at document or
sentence boundaries chosen by dynamic programming: the cost of a plan is its
padding plus a penalty for each document that a boundary splits. A sliding
minimum over the boundaries within one sequence's reach finds each best
predecessor, so the work is linear in the number of boundaries.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caseworks.llm.columns import slices
from caseworks.llm.word_tokens import word_tokens

SEQUENCE = 4096
SENTENCE_PENALTY = 16
MID_SENTENCE_PENALTY = 512
_BLOCK = 1_000_000

_SCHEMA = (
    "{key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def boundaries(document_ends: np.ndarray, sentence_ends: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end, from 0 on, and the penalty for ending there.

    A stretch longer than a sequence without any boundary is cut every ``size``
    tokens at the highest penalty.
    """
    natural = np.union1d(document_ends, sentence_ends)
    before = np.concatenate(([0], natural[:-1])) if len(natural) else natural
    forced = [np.arange(a + size, b, size) for a, b in zip(before, natural) if b - a > size]
    at = np.unique(np.concatenate([[0], natural, *forced])).astype(np.int64)
    penalty = np.where(np.isin(at, sentence_ends), SENTENCE_PENALTY, MID_SENTENCE_PENALTY)
    penalty[np.isin(at, document_ends) | (at == 0)] = 0
    return at, penalty


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int = SEQUENCE, last: bool = True) -> list[int]:
    """Ends of the sequences with least padding and penalties together.

    The plan covers everything if ``last``; otherwise it ends at the cheapest
    boundary within the last sequence's reach, and the rest waits for more.
    """
    places, penalties = at.tolist(), penalty.tolist()
    cost, previous = [0] * len(places), [0] * len(places)
    reach: deque[tuple[int, int]] = deque([(0, 0)])  # rising cost plus start, with its boundary
    for j in range(1, len(places)):
        while places[reach[0][1]] < places[j] - size:
            reach.popleft()
        best, previous[j] = reach[0]
        cost[j] = best + size - places[j] + penalties[j]
        while reach and reach[-1][0] >= cost[j] + places[j]:
            reach.pop()
        reach.append((cost[j] + places[j], j))
    j = len(places) - 1
    if not last:
        j = min((i for i in range(j, 0, -1) if places[i] >= places[j] - size), key=cost.__getitem__, default=0)
    cuts = []
    while j:
        cuts.append(places[j])
        j = previous[j]
    return cuts[::-1]


def _short_tail(cuts: list[int]) -> list[int]:
    """Ends a partition without padding: the last sequence is cut into powers
    of two, the only lengths besides the full one that need none."""
    start, end = (cuts[-2] if len(cuts) > 1 else 0), cuts[-1]
    parts = [1 << bit for bit in range((end - start).bit_length() - 1, -1, -1) if (end - start) >> bit & 1]
    return cuts[:-1] + (start + np.cumsum(parts)).tolist()


class _Packer:
    """Packs the documents of one partition as they come, a block at a time."""

    def __init__(self, sentence_marks: np.ndarray, size: int, first_sequence: int):
        self._marks, self._size, self._sequence = sentence_marks, size, first_sequence
        self._docs: list[list] = []  # key, ids not yet packed, ids already packed, all ids
        self._waiting = 0

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        self._docs.append([key, ids, 0, len(ids)])
        self._waiting += len(ids)
        if self._waiting >= _BLOCK:
            yield from self.flush(last=False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        if not self._docs:
            return
        ids = np.concatenate([doc[1] for doc in self._docs])
        ends = np.cumsum([len(doc[1]) for doc in self._docs])
        at, penalty = boundaries(ends, np.flatnonzero(self._marks[ids]) + 1, self._size)
        cuts = best_cuts(at, penalty, self._size, last)
        if last and cuts:
            cuts = _short_tail(cuts)
        stops = np.union1d(ends[ends <= cuts[-1]], cuts)
        starts = np.concatenate(([0], stops[:-1]))
        owners = np.searchsorted(ends, starts, "right")
        numbers = np.searchsorted(cuts, starts, "right")
        opened = np.concatenate(([0], cuts))[numbers]
        for start, stop, owner, number, first in zip(*(x.tolist() for x in (starts, stops, owners, numbers, opened))):
            doc = self._docs[owner]
            piece = ids[start:stop].astype("<u4").tobytes()
            yield doc[0], doc[2], stop - start, zlib.crc32(piece), doc[3], self._sequence + number, start - first, piece
            doc[2] += stop - start
        self._sequence += len(cuts)
        rest = ids[cuts[-1] :]
        self._waiting = len(rest)
        self._docs = self._docs[np.searchsorted(ends, cuts[-1], "right") :]
        if self._docs:
            self._docs[0][1] = self._docs[0][1][len(self._docs[0][1]) - (self._docs[0][3] - self._docs[0][2]) :]


def pack(
    docs: DataFrame, definition: bytes, end_id: int, size: int = SEQUENCE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each piece of a document in a sequence, with its ``ids``
    (little-endian unsigned 32-bit integers).

    ``definition`` is the content of a vocabulary file that ``word_tokens`` can
    use; ``end_id`` follows every document, so a null or empty text is that id
    alone. ``start`` counts the document's ids before the piece, ``offset``
    those before it in its sequence. Each partition of ``docs`` is packed by
    itself, in its own order, and ends in sequences whose lengths are powers of
    two. Sequence ids are unique, not consecutive. Repeated rows are packed
    each time they come; an empty table gives no rows.
    """
    docs = docs.select(key, text)
    name = docs.schema[0]
    schema = _SCHEMA.format(key=f"`{name.name}` {name.dataType.simpleString()}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_buffer(definition).get_vocab()
        marks = np.zeros(max(*vocabulary.values(), end_id) + 1, bool)
        marks[[i for token, i in vocabulary.items() if token.removesuffix("</w>") in {".", "!", "?", "...", '."', ".)"}]] = True
        tokens = word_tokens(definition)
        packer = _Packer(marks, size, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4")
        kind = None
        for batch in batches:
            kind = kind or batch.schema[0].type
            for part in slices(batch, 1):
                encoded = tokens.encode(part.column(1).cast(pa.binary()).to_pylist())
                rows = []
                for value, ids in zip(part.column(0).to_pylist(), encoded):
                    rows += packer.add(value, np.concatenate((np.frombuffer(ids, "<u4"), end)))
                if rows:
                    yield _batch(rows, kind, name.name)
        rows = list(packer.flush())
        if rows:
            yield _batch(rows, kind, name.name)

    return docs.mapInArrow(run, schema)


def _batch(rows: list[tuple], kind: pa.DataType, key: str) -> pa.RecordBatch:
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [kind, *[pa.int64()] * 6, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
