"""Approximate nearest neighbours by one pruned graph in each shard.

Vectors are dealt into shards by a hash. In each shard every vector gets edges
to near vectors in diverse directions: a greedy search from the medoid proposes
neighbours, and a proposal is dropped if a kept neighbour is much nearer to it
than the vector itself. Queries walk every shard's graph with a beam, and the
shards' best candidates are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_ROWS = 8192
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 96
SLACK = 1.2
QUERY_BLOCK = 4096


class Graph:
    """A directed graph over the rows of ``vectors`` with at most ``degree`` edges from each."""

    def __init__(self, vectors: np.ndarray, edges: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self._norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.start = int(self._to(self.vectors.mean(0)).argmin())
        self.edges = edges or [np.zeros(0, np.int32) for _ in vectors]

    def _to(self, query: np.ndarray, rows=slice(None)) -> np.ndarray:
        """Squared distances to the query, less the query's own square."""
        return self._norms[rows] - 2 * (self.vectors[rows] @ query)

    def search(self, query: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that a beam search meets, nearest first, and their distances.
        The first ``beam`` of them are its answer."""
        met = np.zeros(len(self.vectors), bool)
        met[self.start] = True
        rows, distances = np.array([self.start]), self._to(query, [self.start])
        done = np.zeros(1, bool)
        while not done.all():
            # A few open rows at a time keep the work in large array operations.
            at = np.flatnonzero(~done)[:4]
            done[at] = True
            new = np.concatenate([self.edges[row] for row in rows[at]])
            new = np.unique(new[~met[new]])
            if len(new):
                met[new] = True
                rows = np.concatenate((rows, new))
                distances = np.concatenate((distances, self._to(query, new)))
                done = np.concatenate((done, np.zeros(len(new), bool)))
                order = np.argsort(distances, kind="stable")[:beam]
                rows, distances, done = rows[order], distances[order], done[order]
        return rows, distances

    def prune(self, row: int, proposed: np.ndarray, degree: int, slack: float) -> np.ndarray:
        """At most ``degree`` of the proposed neighbours, near ones first, without
        those that a kept one is ``slack`` times nearer to than the row is."""
        proposed = proposed[proposed != row]
        distances = self._to(self.vectors[row], proposed) + self._norms[row]
        order = np.argsort(distances, kind="stable")
        proposed, distances = proposed[order], distances[order]
        near = self.vectors[proposed]
        between = self._norms[proposed][:, None] + self._norms[proposed] - 2 * near @ near.T
        hidden = between * slack**2 <= distances
        open_, kept = np.ones(len(proposed), bool), []
        for i in range(len(proposed)):
            if open_[i]:
                kept.append(i)
                if len(kept) == degree:
                    break
                open_ &= ~hidden[i]
        return proposed[kept].astype(np.int32)

    def build(self, degree: int = DEGREE, beam: int = BUILD_BEAM, slack: float = SLACK, seed: int = 7) -> Graph:
        """Connects every row, in random order, with what a search for it finds."""
        for row in np.random.default_rng(seed).permutation(len(self.vectors)).tolist():
            found, _ = self.search(self.vectors[row], beam)
            self.edges[row] = self.prune(row, np.union1d(found, self.edges[row]), degree, slack)
            for other in self.edges[row].tolist():
                back = self.edges[other]
                if row not in back:
                    back = np.append(back, np.int32(row))
                    self.edges[other] = back if len(back) <= 2 * degree else self.prune(other, back, degree, slack)
        return self


def usable(vector: str) -> str:
    """SQL for: the vector has components, all finite, and not all of them zero."""
    finite = f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    return f"coalesce(size({vector}) > 0 AND {finite} AND exists({vector}, x -> x <> 0), false)"


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def build_graphs(vectors: DataFrame, copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``shard``, ``vec_id``, ``place``, ``embedding`` and ``edges`` (places in
    the shard) of every vector that can be among a query's nearest.

    Of equal vectors only the ``copies`` with the smallest ids can be, so the
    others get no node. Shards hold about ``shard_rows`` vectors.
    """
    rows = vectors.where(usable("embedding"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= copies).drop("copy")
    rows = rows.checkpoint()
    shards = max(1, math.ceil(rows.count() / shard_rows))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        edges = Graph(_matrix(table["embedding"], len(table))).build().edges
        table = table.append_column("place", pa.array(range(len(table)), pa.int32()))
        return table.append_column("edges", pa.array(edges, pa.list_(pa.int32())))

    dealt = rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    schema = "vec_id long, embedding array<float>, shard int, place int, edges array<int>"
    # A task for each shard: small as the rows are, connecting them takes long.
    return dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(build, schema)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` (unique) and ``embedding``, all of one length.
    A query never finds the row with its own id. Vectors that are null, empty
    or zero, or that hold a null or a non-finite component, take no part.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest
    first and the smaller ``vec_id`` first on ties. With ``k`` or fewer other
    vectors all are returned; empty tables give no rows.
    """
    graphs = build_graphs(vectors.select("vec_id", F.col("embedding").cast("array<float>")), k + 1, shard_rows).checkpoint()
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<float>").alias("query"))
    asked = asked.where(usable("query"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    shards = (graphs.agg(F.max("shard")).first()[0] or 0) + 1
    # Every shard gets every query, in blocks of bounded size.
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(nodes: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if len(nodes) and len(wanted):
            nodes = nodes.sort_by("place")
            ids, exact = nodes["vec_id"].to_numpy(), _matrix(nodes["embedding"], len(nodes)).astype(np.float64)
            graph = Graph(exact, [np.array(edges, np.int32) for edges in nodes["edges"].to_pylist()])
            points = _matrix(wanted["query"], len(wanted))
            for query, point in zip(wanted["query_id"].to_pylist(), points):
                rows, _ = graph.search(point, SEARCH_BEAM)
                rows = rows[ids[rows] != query]
                scores = np.sqrt(((exact[rows] - point.astype(np.float64)) ** 2).sum(1))
                best = np.lexsort((ids[rows], scores))[:k]
                out += zip([query] * len(best), ids[rows][best].tolist(), scores[best].tolist())
        columns = zip(*out) if out else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = found.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
