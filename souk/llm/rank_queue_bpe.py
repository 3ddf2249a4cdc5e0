"""Byte-level BPE encoding with a hierarchical-bitmap queue of merge ranks.

The merges of a pre-token are taken in order of rank.  Waiting pairs lie in
one bucket per rank; a tree of 64-bit words marks the ranks whose bucket is in
use, so the next rank is found with a few find-first-set steps however long
the pre-token is.  Pairs that earlier merges changed are skipped when met.
Short pre-tokens share one queue, whose buckets numpy works off as a whole.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.llm.chunks import blank_chunks
from souk.llm.held import one_at_a_time

# Splits a text into pre-tokens; merges never cross them.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_CACHED_CHUNKS = 200_000
_CACHED_PIECES = 300_000
# Characters of text whose new pre-tokens are merged together, and the longest
# pre-token, in bytes, that joins in; longer ones go through a queue alone.
_TOGETHER = 4_000_000
_LONGEST_TOGETHER = 128


def text_groups(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """The texts in lists of at most ``size`` characters, or one longer text alone."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


class RankBitmap:
    """A set of ranks below ``size`` that gives its lowest in a few steps."""

    def __init__(self, size: int):
        self.levels = []
        while True:
            size = (size + 63) >> 6
            self.levels.append([0] * size)
            if size == 1:
                break

    def add(self, rank: int) -> None:
        for level in self.levels:
            rank, bit = rank >> 6, 1 << (rank & 63)
            used = level[rank]
            level[rank] = used | bit
            if used:
                return

    def discard(self, rank: int) -> None:
        for level in self.levels:
            rank, bit = rank >> 6, 1 << (rank & 63)
            level[rank] &= ~bit
            if level[rank]:
                return

    def lowest(self) -> int:
        """The lowest rank in the set, or -1 when it is empty."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return -1
            rank = (rank << 6) | ((word & -word).bit_length() - 1)
        return rank


class BytePairEncoding:
    """A vocabulary of byte strings, whose ids are also their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.waiting = RankBitmap(len(self.bytes_of))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        # Every way to put a token together from two others.
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoding:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank)
                        for token, rank in map(bytes.split, filter(bytes.strip, lines))})

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token of any length."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        rank_of, waiting, buckets = self.ranks.get, self.waiting, {}
        count = len(piece)
        after = list(range(1, count + 1))      # where the token at a position ends
        before = list(range(-1, count - 1))    # where the token before it starts
        pair = [None] * (count + 1)            # rank of merging it with the next one

        def push(rank: int | None, position: int) -> None:
            pair[position] = rank
            if rank is not None:
                if rank in buckets:
                    heapq.heappush(buckets[rank], position)
                else:
                    buckets[rank] = [position]
                    waiting.add(rank)

        for i in range(count - 1):
            push(rank_of(piece[i:i + 2]), i)
        while (rank := waiting.lowest()) >= 0:
            i = heapq.heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                waiting.discard(rank)
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = None
            if end < count:
                before[end] = i
                push(rank_of(piece[i:after[end]]), i)
            else:
                pair[i] = None
            if before[i] >= 0:
                push(rank_of(piece[before[i]:end]), before[i])
        ids, i = [], 0
        while i < count:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining two tokens, -1 where no token results."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pre-tokens, taken through one queue together.

        A bucket holds positions of all pre-tokens; each turn merges the
        leftmost one of every pre-token, as :meth:`merge` would.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        token = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        count = len(token)
        owner = np.append(np.repeat(np.arange(len(pieces), dtype=np.int32), lengths), np.int32(-1))
        after, before = np.arange(1, count + 2, dtype=np.int32), np.arange(-1, count, dtype=np.int32)
        pair = np.full(count + 1, -1, dtype=np.int32)
        alive = np.ones(count, dtype=bool)
        token = np.append(token, np.int32(0))
        buckets: dict[int, list[np.ndarray]] = {}
        waiting = self.waiting

        def push(positions: np.ndarray) -> None:
            """Queue these positions by the rank of their pair with what follows."""
            ranks = np.where(owner[positions] == owner[after[positions]],
                             self._pair_ranks(token[positions], token[after[positions]]), -1)
            pair[positions] = ranks
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(ranks)]):
                rank = int(ranks[a])
                if rank in buckets:
                    buckets[rank].append(positions[a:b])
                else:
                    buckets[rank] = [positions[a:b]]
                    waiting.add(rank)

        push(np.arange(count, dtype=np.int32))
        while (rank := waiting.lowest()) >= 0:
            held = buckets.pop(rank)
            at = held[0] if len(held) == 1 else np.unique(np.concatenate(held))
            at = at[pair[at] == rank]
            first = np.diff(owner[at], prepend=-1) != 0
            later = at[~first]
            if len(later):
                buckets[rank] = [later]
                at = at[first]
            else:
                waiting.discard(rank)
            if not len(at):
                continue
            gone = after[at]
            alive[gone], pair[gone] = False, -1
            token[at] = rank
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            left = left[(left >= 0) & (owner[left] == owner[at])]
            push(np.concatenate([left, at]))
        kept = np.flatnonzero(alive)
        ids = token[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner[kept], minlength=len(pieces)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of these chunks."""
        cut = {c: [p.encode("utf-8", "replace") for p in self.split(c)] for c in chunks}
        known = self.pieces
        unknown = list({p for pieces in cut.values() for p in pieces if p not in known})
        short = []
        for piece in unknown:
            if piece in self.ranks or len(piece) > _LONGEST_TOGETHER:
                known[piece] = array("I", self.merge(piece)).tobytes()
            else:
                short.append(piece)
        if short:
            known.update(zip(short, self.merge_many(short)))
        for chunk, pieces in cut.items():
            self.chunks[chunk] = b"".join(map(known.__getitem__, pieces))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        for group in text_groups(texts, _TOGETHER):
            cut = [blank_chunks(t) for t in group]
            if len(self.chunks) > _CACHED_CHUNKS:
                self.chunks.clear()
            if len(self.pieces) > _CACHED_PIECES:
                self.pieces.clear()
            self._learn(set().union(*cut).difference(self.chunks))
            for chunks in cut:
                yield b"".join(map(self.chunks.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        numbers = array("I")
        numbers.frombytes(ids)
        return b"".join(map(self.bytes_of.__getitem__, numbers))


CODED = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])


@one_at_a_time
def load_encoding(path: str) -> BytePairEncoding:
    return BytePairEncoding.from_file(path)


def token_ids(text: Column, rank_file: str) -> Column:
    """The ids of each text as little-endian 32-bit numbers; null as empty text."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array(encoding.encode(t.as_py() or "" for t in texts), pa.binary())

    return encode(text)


def round_trip(text: Column, rank_file: str) -> Column:
    """A struct of :func:`token_ids` and the bytes that they decode to.

    One Python worker does both, which holds the vocabulary once.
    """

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoding, done = load_encoding(rank_file), []
        # Group by group, so that one group at a time is held as Python objects.
        for group in text_groups((t.as_py() or "" for t in texts), _TOGETHER):
            ids = pa.array(encoding.encode(group), pa.binary())
            decoded = pa.array((encoding.decode(i.as_py()) for i in ids), pa.binary())
            done.append(pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"]))
        return pa.concat_arrays(done) if done else pa.array([], CODED)

    return encode_and_decode(text)


def decoded_bytes(ids: Column, rank_file: str) -> Column:
    """The bytes that a column of :func:`token_ids` stands for."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array([encoding.decode(i.as_py() or b"") for i in column], pa.binary())

    return decode(ids)
