"""Sorted shards of near equal size from an iterated histogram.

Candidate boundaries (probes) are counted exactly: how many bytes sort below
each, over all partitions.  Probes then close in on the boundaries whose
count is still off, until every shard meets the tolerance; only then do the
rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.llm.common import free_name

# Probes counted in one turn, shared by the boundaries still searched.
PROBES = 4096
# Shards are written in pieces of about this size, one task each.
PIECE_BYTES = 64 << 20
_HALF = 1 << 63


class Boundaries:
    """Sorted positions in the order of (key, tie), both signed 64-bit."""

    def __init__(self, positions: list[int]):
        self.keys = np.array([(p >> 64) - _HALF for p in positions], dtype=np.int64)
        self.ties = np.array([(p & (2 * _HALF - 1)) - _HALF for p in positions], dtype=np.int64)

    def below(self, keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """How many boundaries are at or before each row."""
        low = np.searchsorted(self.keys, keys, "left")
        high = np.searchsorted(self.keys, keys, "right")
        # Among boundaries with the row's own key the tie decides.
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            after = ties[open_] >= self.ties[middle]
            low[open_[after]] = middle[after] + 1
            high[open_[~after]] = middle[~after]
        return low


def _position(key: int, tie: int) -> int:
    return ((key + _HALF) << 64) | (tie + _HALF)


def _count_below(sizes: DataFrame, probes: list[int]) -> tuple[list[int], list[int]]:
    """Rows and bytes that sort before each probe; one row a partition and gap."""
    cut = Boundaries(probes)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(len(probes) + 1, dtype=np.int64)
        total = np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            at = cut.below(batch.column("key").to_numpy(), batch.column("tie").to_numpy())
            rows += np.bincount(at, minlength=len(rows))
            np.add.at(total, at, batch.column("size").to_numpy())
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(rows[used]), pa.array(total[used])],
            names=["gap", "n", "size"])

    rows, total = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for r in (sizes.mapInArrow(histogram, "gap long, n long, size long").groupBy("gap")
              .agg(F.sum("n").alias("n"), F.sum("size").alias("size")).collect()):
        rows[r.gap], total[r.gap] = r.n, r.size
    return np.cumsum(rows)[:-1].tolist(), np.cumsum(total)[:-1].tolist()


def find_splitters(sizes: DataFrame, parts: int, tolerance: float,
                   probes: int = PROBES) -> tuple[list[int], list[int]]:
    """``parts - 1`` boundaries that cut the total size evenly, and the rows before each.

    ``sizes`` has long columns ``key``, ``tie`` and ``size``.  A boundary is
    done when its count is within ``tolerance`` of a part's size, or when no
    row is left between the probes on either side of it.
    """
    ends = sizes.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).first()
    if ends[0] is None:
        return [], []
    bottom, top = _position(ends[0], -_HALF), _position(ends[1], _HALF - 1) + 1
    total = ends[2]
    wanted = [total * i / parts for i in range(1, parts)]
    low = [(bottom, 0, 0)] * len(wanted)             # position, bytes and rows below it
    high = [(top, total, ends[3])] * len(wanted)
    found: dict[int, tuple] = {}
    while len(found) < len(wanted):
        open_ = [i for i in range(len(wanted)) if i not in found]
        each = max(1, probes // len(open_))
        tried = set()
        for i in open_:
            a, b = low[i][0], high[i][0]
            tried.update(a + (b - a) * k // (each + 1) for k in range(1, each + 1))
        tried = sorted(p for p in tried if bottom < p < top)
        rows, sums = _count_below(sizes, tried)
        for i in open_:
            j = int(np.searchsorted(np.array(sums), wanted[i], "right"))
            if j > 0:
                low[i] = max(low[i], (tried[j - 1], sums[j - 1], rows[j - 1]))
            if j < len(tried):
                high[i] = min(high[i], (tried[j], sums[j], rows[j]))
            near = min(low[i], high[i], key=lambda x: abs(x[1] - wanted[i]))
            if (abs(near[1] - wanted[i]) <= tolerance * total / parts
                    or high[i][2] - low[i][2] <= 1 or high[i][0] - low[i][0] <= 1):
                found[i] = near
    chosen = [found[i] for i in range(len(wanted))]
    return [c[0] for c in chosen], [c[2] for c in chosen]


def shard_by_size(rows: DataFrame, *, key: Column, size: Column, shards: int,
                  tie: Column | None = None, tolerance: float = 0.001,
                  piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, sorted by ``key`` across shards.

    ``key`` and ``size`` are whole numbers; shard sizes are equal to within
    ``tolerance``, or as near as single rows allow.  ``slot`` counts a shard's
    rows from 0 without gaps.  A null key sorts first.  Rows with equal keys
    may be parted between shards by ``tie``, by default a hash of the whole
    row; only rows equal in all columns always stay together.  Columns named
    ``shard`` or ``slot`` are replaced.  An empty table gives an empty one.
    """
    names = {n: free_name(rows, f"sort_{n}") for n in ("key", "tie", "size", "at")}
    tie = F.xxhash64(*rows.columns) if tie is None else tie
    keyed = rows.withColumns({
        names["key"]: F.coalesce(key.cast("long"), F.lit(-_HALF)),
        names["tie"]: tie.cast("long"),
        names["size"]: F.coalesce(size.cast("long"), F.lit(0))})
    sizes = write_once(keyed.select(F.col(names["key"]).alias("key"), F.col(names["tie"]).alias("tie"),
                                    F.col(names["size"]).alias("size")), "histogram-sort")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * piece_bytes)))
    splitters, before = find_splitters(sizes, shards * pieces, tolerance / pieces)
    cut = Boundaries(splitters)
    first_row = np.array([0, *before], dtype=np.int64)
    shard_start = first_row[::pieces] if splitters else first_row

    @F.arrow_udf("struct<piece: int, shard: int, first_slot: long>")
    def place(keys: pa.Array, ties: pa.Array) -> pa.Array:
        piece = cut.below(keys.to_numpy(), ties.to_numpy())
        shard = piece // pieces
        return pa.StructArray.from_arrays(
            [pa.array(piece, pa.int32()), pa.array(shard, pa.int32()),
             pa.array(first_row[piece] - shard_start[shard])], names=["piece", "shard", "first_slot"])

    at = names["at"]
    # A partition is one piece, so a row's place in it is the low half of the running id.
    ordered = (keyed.withColumn(at, place(names["key"], names["tie"])).drop(names["size"])
               .repartitionById(shards * pieces, F.col(at)["piece"])
               .sortWithinPartitions(names["key"], names["tie"]))
    in_piece = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumns({"shard": F.col(at)["shard"],
                                 "slot": F.col(at)["first_slot"] + in_piece})
            .drop(names["key"], names["tie"], at))
