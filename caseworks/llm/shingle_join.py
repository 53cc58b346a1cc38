"""Exact similarity join of texts on their sets of word shingles.

Two sets that overlap enough share one of their rarest shingles, and few of a
set's shingles can be missing from its partner. So sets without enough shared
ones drop out early, and the others meet in tiles: one shingle and one band of
set sizes. In a tile, bitmaps of hashed
shingles bound every overlap from above, and only pairs that pass the bound are
compared exactly. Copies stand in as one set. Links within groups of near
copies are first sought from each set to the smallest match in its tile; after
that, only pairs between different groups remain to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseworks.llm.columns import append_columns
from caseworks.llm.components import connected_components

WORDS = 5
PERCENT = 80
BITS = 512
_SLOTS = 1 << 20
_BLOCKS = 64
_BROADCAST_ROWS = 2_000_000
_PAIRS = 1 << 20


def shingle_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words, A-Z in
    lower case. A shorter text is one run; a text without words has none."""
    from xxhash import xxh3_64_intdigest

    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + len(mixed)]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ mixed >> np.uint64(29))


def bitmap(shingles: np.ndarray) -> bytes:
    """Says for each of ``BITS`` buckets whether it holds an odd number of
    shingles: two sets differ in at least as many elements as their bitmaps in bits."""
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % BITS, minlength=BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each of a fixed number of slots.
    The figures only order shingles from rare to frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                np.add.at(slots, (shingle_set(text.as_py()) % np.uint64(_SLOTS)).astype(np.int64), 1)
        part = TaskContext.get().partitionId() % 256
        blocks = [block.astype("<i8").tobytes() for block in np.split(slots, _BLOCKS)]
        yield pa.record_batch(
            {"part": pa.array([part] * _BLOCKS, pa.int32()), "block": pa.array(range(_BLOCKS), pa.int32()), "slots": blocks}
        )

    def add(groups: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(slots.as_py(), "<i8") for slots in groups["slots"])
        return pa.table({"part": groups["part"][:1], "block": groups["block"][:1], "slots": [total.tobytes()]})

    schema = "part int, block int, slots binary"
    parts = docs.select("text").mapInArrow(count, schema)
    for keys in (["part", "block"], ["block"]):
        parts = parts.groupBy(keys).applyInArrow(add, schema)
    rows = sorted((row["block"], row["slots"]) for row in parts.collect())
    return np.concatenate([np.frombuffer(slots, "<i8") for _, slots in rows]) if rows else np.zeros(_SLOTS, np.int64)


def _may_miss(n, percent: int):
    """How many elements of a set of ``n`` a similar set can lack."""
    return n - -(-percent * n // 100)


def _described(docs: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """Adds to each text its set's size, digest, bitmap and rarest shingles: one
    more than a similar set can lack, and a twentieth of the set besides."""
    order = np.minimum(frequencies, 2**31 - 1).astype(np.int32)

    def describe():
        from xxhash import xxh3_128_digest

        def of(text: bytes | None) -> tuple:
            found = shingle_set(text)
            n = len(found)
            rare = np.argsort(order[(found % np.uint64(_SLOTS)).astype(np.int64)], kind="stable")
            prefix = found[rare[: _may_miss(n, percent) + 1 + n // 20]]
            return n, _may_miss(n, percent), xxh3_128_digest(found.tobytes()), bitmap(found), prefix.view(np.int64)

        return lambda rows: list(map(of, rows))

    schema = "n long, may_miss long, digest binary, bits binary, prefix array<long>"
    return append_columns(docs, "text", schema, describe).drop("text")


def _if_small(frame: DataFrame) -> DataFrame:
    """A checkpointed table of ids, marked for broadcast if it is small enough."""
    frame = frame.checkpoint()
    return F.broadcast(frame) if frame.count() <= _BROADCAST_ROWS else frame


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each set and tile: sets enter the tile of their own size band,
    from one power of two to the next, and as guests the band above if it has
    sets that they can match.

    A shingle that only one set has is missing from every other. A set with
    more of those among its rarest than a partner can lack has no partner.
    """
    rows = sets.select(F.explode("prefix").alias("shingle"), "doc").repartition("shingle")
    shared = rows.groupBy("shingle").count().where("count > 1").select("shingle")
    rows = rows.join(shared.hint("shuffle_hash"), "shingle").checkpoint()
    sizes = sets.select("doc", "n", "bits", (F.size("prefix") - F.col("may_miss")).alias("least"))
    partnered = rows.groupBy("doc").count().join(sizes, "doc").where("count >= least").drop("count", "least")
    band = F.floor(F.log2("n")).cast("int")
    reaches = F.floor(F.log2(F.col("n") * 100 / percent)).cast("int")
    rows = rows.join(partnered, "doc").withColumn("band", F.explode(F.array_distinct(F.array(band, reaches))))
    return rows.select("shingle", "band", (F.col("band") != band).cast("int").alias("guest"), "n", "doc", "bits")


def _matches(tiles: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers of all pairs in a tile that could be similar enough, and by
    how many elements they differ at least.

    Rows are in order of tile, size and id. Each step compares every row with
    the one a step further on, so many small tiles cost as little as one."""
    n, group, guest, bits = (tiles[name] for name in ("n", "group", "guest", "bits"))
    tile = np.cumsum(np.concatenate(([0], (np.diff(tiles["shingle"]) != 0) | (np.diff(tiles["band"]) != 0))))
    starts = np.flatnonzero(np.diff(tile, prepend=-1))
    mixed = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
    i, step = np.flatnonzero(mixed[tile]), 0  # tiles of a single group have no pair
    while len(i):
        step += 1
        i = i[i + step < len(n)]
        j = i + step
        near = (tile[i] == tile[j]) & (100 * n[i] >= percent * n[j])
        i, j = i[near], j[near]
        open_ = np.flatnonzero((group[i] != group[j]) & ((guest[i] == 0) | (guest[j] == 0)))
        a, b = i[open_], j[open_]
        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
        fit = differ * (100 + percent) <= (n[a] + n[b]) * (100 - percent)
        if fit.any():
            yield a[fit], b[fit], differ[fit]


def _candidates(tiles: DataFrame, percent: int, keep: str) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of different groups that pass the bounds:
    ``all`` of them, or for each set in a tile only the ``first`` that it
    matches, or the ``closest`` by their bitmaps. With ``first``, all sets that
    match any come with themselves too."""

    def settle(parts: list[dict[str, np.ndarray]]) -> Iterator[np.ndarray]:
        tiles = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        doc = tiles["doc"]
        partner, least, seen = np.full(len(doc), -1), np.full(len(doc), np.iinfo(np.int64).max), np.zeros(len(doc), bool)
        for a, b, differ in _matches(tiles, percent):
            if keep == "all":
                yield _pairs(doc[a], doc[b])
            elif keep == "first":
                partner[b] = a  # later steps reach further back
                seen[a] = seen[b] = True
            else:
                for one, other in ((a, b), (b, a)):  # no set occurs twice on one side of a step
                    closer = differ < least[one]
                    partner[one[closer]], least[one[closer]] = other[closer], differ[closer]
        led = np.flatnonzero(partner >= 0)
        one, other = doc[partner[led]], doc[led]
        if keep == "closest":
            one, other = np.minimum(one, other), np.maximum(one, other)
        yield _pairs(np.concatenate((one, doc[seen])), np.concatenate((other, doc[seen])))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Long sets share many tiles, so pairs are combined before they leave the task."""
        found, held = np.zeros((0, 2), np.int64), 0
        for part in chain.from_iterable(compared(batches)):
            found = np.concatenate((found, part))
            if len(found) > 2 * held + _PAIRS:
                found = np.unique(found, axis=0)
                held = len(found)
            if held > _PAIRS:
                yield _pair_batch(found)
                found, held = found[:0], 0
        yield _pair_batch(np.unique(found, axis=0))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[np.ndarray]]:
        waiting: list[dict[str, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {name: batch[name].to_numpy() for name in ("shingle", "band", "guest", "n", "doc", "group")}
            columns["bits"] = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint64).reshape(-1, BITS // 64)
            # The last tile may go on in the next batch.
            last = (columns["shingle"] == columns["shingle"][-1]) & (columns["band"] == columns["band"][-1])
            cut = int(np.argmax(last))
            if cut:
                yield settle([*waiting, {name: column[:cut] for name, column in columns.items()}])
                waiting = []
            elif waiting and (waiting[-1]["shingle"][-1], waiting[-1]["band"][-1]) != (columns["shingle"][0], columns["band"][0]):
                yield settle(waiting)
                waiting = []
            waiting.append({name: column[cut:] for name, column in columns.items()})
        if waiting:
            yield settle(waiting)

    dealt = tiles.repartition("shingle", "band").sortWithinPartitions("shingle", "band", "n", "doc")
    return dealt.mapInArrow(pairs, "a long, b long").distinct()


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)


def _pair_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, by exact intersection."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"]):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")
    return joined.select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def link_similar(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Texts link when their sets of 5-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id reachable by links,
    a row's own among them. Null texts and texts without words have no shingles
    and link with nothing. ``key`` holds unique integers; a row with a null key
    gets a null component. Empty tables give no rows.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    described = _described(docs, _frequencies(docs), percent).checkpoint()
    real = described.where("n > 0 AND doc IS NOT NULL")
    copies = real.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("count")).checkpoint()
    repeated = copies.where("count > 1").select("digest", "first")
    again = _if_small(real.select("digest", "doc").join(repeated, "digest").where("doc > first").select("doc"))
    sets = real.join(again, "doc", "left_anti")

    tiles = _tiles(sets, percent).checkpoint()
    first = _candidates(tiles.withColumn("group", F.col("doc")), percent, "first").checkpoint()
    small = _if_small(first.select(F.explode(F.array("a", "b")).alias("doc")).distinct())
    shingles = append_columns(
        docs.join(small, "doc", "left_semi"), "text", "shingles binary", lambda: lambda rows: [(shingle_set(row).tobytes(),) for row in rows]
    )
    shingles = shingles.select("doc", "shingles").checkpoint()

    links = _verified(first.where("a <> b"), shingles, percent).checkpoint()
    left = tiles.join(small, "doc", "left_semi")
    # One link joins two groups, however many there are between them. So each set
    # is first compared with the closest one outside its group, twice, and only
    # then with all that are still outside.
    components = connected_components(links)
    for keep in ("closest", "closest", "all"):
        grouped = left.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn("group", F.coalesce("component", "doc"))
        pairs = _candidates(grouped, percent, keep).checkpoint()
        more = _verified(pairs, shingles, percent).checkpoint()
        # Groups only grow, so a set that fits none outside its own is done.
        left = left.join(_if_small(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()), "doc", "left_semi")
        if not more.isEmpty():
            links = links.union(more)
            components = connected_components(links)

    named = copies.drop("count").join(components.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("digest", F.coalesce("component", "first").alias("component_id"))
    rows = described.select("doc", "n", F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("digest")).alias("digest"))
    result = rows.join(named, "digest", "left")
    return result.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
