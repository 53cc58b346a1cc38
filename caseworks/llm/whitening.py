"""Whitening of embeddings: components without correlation, each with variance 1.

The variance of a sum of two dimensions is the sum of their variances and twice
their covariance. So it is enough to add up squares: of every dimension and of
every sum of two dimensions. On whole numbers these sums are exact in any order
and in any number of tasks, and only as many of them as there are pairs of
dimensions reach the driver, which takes the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
SHIFT = 1_000_000
_ENTRIES = 1 << 20
_SAFE = 2.0**62
_LIMB = 10**18


def whole_vectors(vectors: pa.Array, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrices of whole numbers ``floor(SCALE * c) + SHIFT``,
    for all vectors of one length at a time. Vectors that are null, empty or
    hold null or non-finite entries are left out."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    for size in np.unique(lengths[lengths > 0]) if length is None else [length]:
        at = np.flatnonzero(lengths == size)
        for rows in np.array_split(at, len(at) * size // _ENTRIES + 1):
            entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
            matrix = entries.to_numpy(zero_copy_only=False).reshape(-1, size)
            whole = np.isfinite(matrix).all(1)
            scaled = np.floor(SCALE * matrix[whole])
            exact = np.abs(scaled).max(initial=0) < 2**52
            scaled = scaled.astype(np.int64) if exact else np.array([[int(c) for c in row] for row in scaled], object)
            yield rows[whole], scaled + SHIFT


def _total(frame: DataFrame, vector: str, sums: Callable[[np.ndarray], np.ndarray], length: int | None = None) -> DataFrame:
    """(length, slot, limb, total): ``sums`` of all matrices, added up slot by
    slot. Large sums are split into limbs of 18 digits, so that none overflows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in whole_vectors(batch.column(0), length):
                totals[matrix.shape[1]] = totals.get(matrix.shape[1], 0) + sums(matrix).astype(object)
        for size, total in totals.items():
            limb = 0
            while limb == 0 or total.any():
                sign = np.where(total < 0, -1, 1)
                rest = np.abs(total) // _LIMB
                part = (sign * (np.abs(total) - rest * _LIMB)).astype(np.int64)
                slots = np.arange(len(part), dtype=np.int32)
                yield pa.record_batch({"length": np.full_like(slots, size), "slot": slots, "limb": np.full_like(slots, limb), "total": part})
                total, limb = sign * rest, limb + 1

    parts = frame.select(vector).mapInArrow(run, "length int, slot int, limb int, total long")
    return parts.groupBy("length", "slot", "limb").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def _slots(totals: DataFrame) -> list[int]:
    """The whole sums, in order of their slots."""
    sums: dict[int, int] = {}
    for row in totals.collect():
        sums[row["slot"]] = sums.get(row["slot"], 0) + int(row["total"]) * _LIMB ** row["limb"]
    return [sums[slot] for slot in sorted(sums)]


def _squares(matrix: np.ndarray) -> np.ndarray:
    """Sums of squares, in 64 bits where they fit."""
    largest = float(np.abs(matrix).max(initial=0))
    return np.square(matrix if largest**2 * len(matrix) < _SAFE else matrix.astype(object)).sum(0)


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the dimension sums ``sums`` gave ``projection`` (a
    column for each component) and the share of all variance in each."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(frame: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening | None:
    """Learns the whitening of all usable vectors of a table; ``None`` without any.

    Vectors of another length than most are not usable. Where the vectors vary
    in fewer than ``components`` directions, the rest have a projection of NaN.
    """
    first = _total(frame, vector, lambda m: np.concatenate([[len(m)], m.sum(0)])).checkpoint()
    usual = first.where("slot = 0 AND limb = 0").orderBy(F.desc("total"), "length").first()
    if usual is None:
        return None
    size = usual["length"]
    n, *sums = _slots(first.where(F.col("length") == size))
    # Whole numbers near the means keep the squares small; what they lack is put right below.
    centre = np.array([round(Fraction(s, n)) for s in sums], object)
    centre = centre.astype(np.int64) if np.abs(centre).max() < 2**52 else centre

    def squares(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - centre
        pairs = [_squares(centred[:, i : i + 1] + centred[:, i + 1 :]) for i in range(size - 1)]
        return np.concatenate([_squares(centred), *pairs])

    totals = _slots(_total(frame, vector, squares, size))
    off = [s - n * int(c) for s, c in zip(sums, centre)]
    variance = [n * totals[i] - off[i] ** 2 for i in range(size)]  # times n * n, as are the others
    covariance = np.zeros((size, size))
    slot = size
    for i in range(size):
        covariance[i, i] = Fraction(variance[i], n * n)
        for j in range(i + 1, size):
            of_sum = n * totals[slot] - (off[i] + off[j]) ** 2
            covariance[i, j] = covariance[j, i] = Fraction(of_sum - variance[i] - variance[j], 2 * n * n)
            slot += 1

    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    real = values > size * np.finfo(float).eps * max(values[0], 0)
    scale = np.sqrt(np.where(real, values, np.nan))
    projection = directions / scale
    varied = projection[:, real]
    error = np.abs(varied.T @ covariance @ varied - np.eye(varied.shape[1])).max(initial=0)
    explained = np.where(real, values, 0) / (np.trace(covariance) or 1)
    return Whitening(n, sums, projection, explained, float(error))


def whiten(frame: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for each usable vector and component, numbered from 1:

    ``n`` vectors were fitted; ``deviation`` is the exact squared distance of
    ``n`` times the vector, in whole numbers, from the sum of all (null beyond a
    long); ``whitened`` is the vector's value on the component (null for one
    without variance), and ``explained`` the component's share of the variance.
    ``identity_error`` is the largest difference of the whitened values'
    covariance from the identity. Null keys and repeated rows stay as they are;
    without usable vectors there are no rows.
    """
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return frame.sparkSession.createDataFrame([], schema)
    size, count = model.projection.shape
    sums = np.array(model.sums, object)
    mean = np.array([float(Fraction(s, model.n)) for s in model.sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in whole_vectors(batch.column(1), size):
                away = (matrix - mean).astype(float)
                fits = np.square(away * model.n).sum(1).max(initial=0) < _SAFE and model.n * np.abs(matrix).max(initial=0) < _SAFE
                apart = model.n * matrix - sums.astype(np.int64) if fits else model.n * matrix.astype(object) - sums
                deviation = [d if d < 2**63 else None for d in np.square(apart).sum(1).tolist()]
                each = np.repeat(np.arange(len(rows)), count)
                yield pa.record_batch(
                    {
                        key: batch.column(0).take(pa.array(rows[each])),
                        "component": pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                        "n": pa.array(np.full(len(each), model.n)),
                        "deviation": pa.array(deviation, pa.int64()).take(pa.array(each)),
                        "whitened": pa.array((away @ model.projection).ravel(), from_pandas=True),
                        "explained": pa.array(np.tile(model.explained, len(rows))),
                        "identity_error": pa.array(np.full(len(each), model.identity_error)),
                    }
                )

    return frame.select(F.col(key).cast("long"), vector).mapInArrow(run, schema)
