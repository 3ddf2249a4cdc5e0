"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

Each text gets a 64-bit fingerprint: the majority, bit by bit, over the
hashes of its word shingles.  Distinct fingerprints are laid out by the
population counts of their four quarters and cut into tiles.  Two tiles are
compared with exclusive-or and bit counts only if those counts allow a pair
within the radius, as every differing bit changes a count by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.llm.common import free_name
from souk.llm.components import connected_components, lookup_each
from souk.llm.held import let_go

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
_TILE = 512
# Fingerprints in one block; a task compares two blocks.
BLOCK = 32_768
_QUARTER = np.uint64(0xFFFF)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text, as a signed 64-bit number.

    ASCII capitals count as small letters.  A text shorter than a shingle is
    one shingle; a null text or one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = ends - np.fromiter(map(len, found), np.int64, len(found)) - 1
    count = max(1, len(found) - words + 1)
    last = (ends - 1)[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    bits = np.zeros(64, dtype=np.int64)
    starts = starts[:count].tolist()
    for at in range(0, count, 1 << 16):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + (1 << 16)], last[at:at + (1 << 16)])])
        rows = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bits += rows.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bits > count).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The :func:`fingerprint` of each text."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        let_go()
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return fingerprints(text)


def quarter_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits in each 16-bit quarter of unsigned fingerprints, one row each."""
    return np.stack([np.bitwise_count((prints >> np.uint64(s)) & _QUARTER)
                     for s in (48, 32, 16, 0)], axis=1).astype(np.int16)


def _least_distance(low_a, high_a, low_b, high_b) -> np.ndarray:
    """Bits that must differ between tiles with these ranges of quarter counts."""
    return np.maximum(0, np.maximum(low_a - high_b, low_b - high_a)).sum(axis=-1)


class _Groups:
    """Union-find over positions, with labels that numpy can compare."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        found = self.parent[at]
        while True:
            above = self.parent[found]
            if (above == found).all():
                self.parent[at] = found
                return found
            found = above

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = int(self.parent[x])
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def links_between(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Links that connect all fingerprints within ``radius`` bits of each other.

    Compares every pair between two blocks, or within one (``right`` is None),
    and returns rows of two fingerprints.  Pairs that earlier links connect
    are left out, so there are fewer links than fingerprints.
    """
    every = left if right is None else np.concatenate([left, right])
    counts = quarter_counts(every)

    def tiles(start: int, stop: int) -> list[slice]:
        return [slice(a, min(a + _TILE, stop)) for a in range(start, stop, _TILE)]

    rows = tiles(0, len(left))
    cols = rows if right is None else tiles(len(left), len(every))
    ranges = [np.array([[counts[t].min(axis=0), counts[t].max(axis=0)] for t in side])
              for side in (rows, cols)]
    groups, links = _Groups(len(every)), []
    for i, row in enumerate(rows):
        gap = _least_distance(ranges[0][i, 0], ranges[0][i, 1], ranges[1][:, 0], ranges[1][:, 1])
        for j in np.flatnonzero(gap <= radius):
            if right is None and j < i:
                continue
            col = cols[j]
            near = np.bitwise_count(every[row, None] ^ every[None, col]) <= radius
            a, b = np.nonzero(near)
            a, b = a + row.start, b + col.start
            if right is None and j == i:
                a, b = a[a < b], b[a < b]
            while len(a):
                ra, rb = groups.roots(a), groups.roots(b)
                apart = np.flatnonzero(ra != rb)
                if not len(apart):
                    break
                # One pair for each pair of groups, then look again.
                _, first = np.unique(ra[apart] * len(every) + rb[apart], return_index=True)
                for k in apart[first]:
                    if groups.join(int(a[k]), int(b[k])):
                        links.append((every[a[k]], every[b[k]]))
    return np.array(links, dtype=np.uint64).reshape(-1, 2)


def _blocks(prints: DataFrame, block: int) -> DataFrame:
    """Distinct fingerprints as rows ``(block, prints, low, high)``.

    Sorted by quarter counts across the cluster; a block has at most ``block``
    fingerprints and the range of their quarter counts.
    """
    counts = F.concat(*[F.char(65 + F.bit_count(F.shiftrightunsigned("fp", s).bitwiseAND(0xFFFF)))
                        for s in (48, 32, 16, 0)])
    ordered = prints.select("fp", counts.alias("counts"))
    total = ordered.count()
    parts = max(1, -(-total // (block // 2)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column("fp").to_numpy() for b in batches]
        values = np.concatenate(held) if held else np.zeros(0, np.int64)
        for start in range(0, len(values), block):
            own = values[start:start + block].view(np.uint64)
            quarters = quarter_counts(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([own.tobytes()], pa.binary()),
                 pa.array([quarters.min(axis=0).tolist()], pa.list_(pa.int32())),
                 pa.array([quarters.max(axis=0).tolist()], pa.list_(pa.int32()))],
                names=["prints", "low", "high"])

    return (ordered.repartitionByRange(parts, "counts", "fp").sortWithinPartitions("counts", "fp")
            .mapInArrow(cut, "prints binary, low array<int>, high array<int>")
            .withColumn("block", F.monotonically_increasing_id()))


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect the fingerprints ``fp`` within ``radius`` bits.

    ``prints`` has each fingerprint once.  All pairs of blocks that the
    population counts allow are compared; a task holds two blocks.  The
    table of block ranges, one row for ``block`` fingerprints, is the only
    thing that the driver reads.
    """
    blocks = write_once(_blocks(prints, block), "simhash-blocks")
    ranges = blocks.select("block", "low", "high").orderBy("block").collect()
    ids = np.array([r.block for r in ranges], dtype=np.int64)
    low, high = (np.array([r[name] for r in ranges]).reshape(-1, 4) for name in ("low", "high"))

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, data in zip(batch.column("block"), batch.column("prints")):
                at = int(np.searchsorted(ids, own.as_py()))
                near = np.flatnonzero(_least_distance(low[at], high[at], low, high) <= radius)
                first, second = np.minimum(near, at), np.maximum(near, at)
                for a, b in zip(first.tolist(), second.tolist()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([a]), pa.array([b]), pa.array([at == a]),
                         pa.array([data.as_py()], pa.binary())],
                        names=["a", "b", "is_first", "prints"])

    def compare(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        sides = [np.frombuffer(p, np.uint64) for p in
                 pair.sort_values("is_first", ascending=False)["prints"]]
        found = links_between(sides[0], sides[1] if len(sides) > 1 else None, radius)
        return pd.DataFrame(found.view(np.int64), columns=["a", "b"])

    return (blocks.select("block", "prints")
            .mapInArrow(partners, "a long, b long, is_first boolean, prints binary")
            .groupBy("a", "b").applyInPandas(compare, "a long, b long"))


def _components(marked: DataFrame, radius: int) -> DataFrame:
    """``fp``, its ``component`` and ``smallest`` ``key`` for each fingerprint of ``marked``."""
    distinct = write_once(marked.groupBy("fp").agg(F.min("key").alias("smallest")),
                          "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fp"), radius))
    return (distinct.join(groups.select(F.col("node").alias("fp"), "component"), "fp", "left")
            .withColumn("component", F.coalesce("component", "fp")))


def near_duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``key``, ``fingerprint`` (signed) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest key that links reach.  Equal texts
    are compared once.  Every row is kept, repeated ones too; a component
    whose keys are all null has a null id.
    """
    marked = write_once(docs.select(F.col(key).alias("key"),
                                    fingerprint_column(F.col(text), words).alias("fp")),
                        "fingerprints")
    rooted = _components(marked, radius)
    smallest = (rooted.groupBy("component").agg(F.min("smallest").alias("component_id")))
    named = lookup_each(rooted, smallest, "component").select("fp", "component_id")
    return (marked.join(named, "fp")
            .select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                      words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near copies: the one with the smallest key.

    Groups are those of :func:`near_duplicate_groups`, told apart by their texts
    alone, so rows with different texts both stay if they share a key.  Rows
    without a key come last in their group.
    """
    # Nulls leave a hash as it is, so where they are is hashed as well.
    row = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), row.alias("row"))
    marked = docs.select(order.alias("key"), fingerprint_column(F.col(text), words).alias("fp"))
    first = (_components(marked, radius).groupBy("component").agg(F.min("smallest").alias("first"))
             .select(F.col("first.row").alias("row")))
    name = free_name(docs, "row")
    return (docs.withColumn(name, row).join(first.withColumnRenamed("row", name), name, "left_semi")
            .select(*docs.columns).dropDuplicates())
