"""Documents packed into training sequences with a bounded number of open windows.

Every task keeps a fixed number of windows open.  A piece goes to the window
that it fills best.  When it fits in none, the fullest window is topped up
with the start of the piece and emitted, which frees its place.  What stays
open at the end of the tasks is packed again by fewer and fewer tasks; the last
one merges the leftovers, so no sequence needs padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.llm.text_encoder import load_encoder

WINDOW = 1024
OPEN_WINDOWS = 64
END_ID = 0
# Ids that one task packs again at most; so many tokens fit in its memory many times over.
IDS_PER_TASK = 16_000_000
_BATCH_BYTES = 4 << 20

# A piece of a document: its key, where it starts there, its ids and the document's length.
Piece = tuple[int | None, int, bytes, int]


def cut_at(piece: Piece, count: int) -> tuple[Piece, Piece]:
    """The first ``count`` ids of a piece, and the rest."""
    key, start, ids, total = piece
    return (key, start, ids[:4 * count], total), (key, start + count, ids[4 * count:], total)


class OpenWindows:
    """At most ``most`` unfinished sequences, ordered by the room they have left."""

    def __init__(self, window: int = WINDOW, most: int = OPEN_WINDOWS):
        self.window, self.most = window, most
        self.room: list[tuple[int, int]] = []
        self.held: dict[int, list[Piece]] = {}
        self.opened = 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put a piece in place; yields the sequences that this completes."""
        while (length := len(piece[2]) // 4) >= self.window:
            whole, piece = cut_at(piece, self.window)
            yield [whole]
        while length:
            at = bisect_left(self.room, (length, -1))
            if at == len(self.room) and len(self.room) < self.most:
                self.opened += 1
                self.held[self.opened] = [piece]
                insort(self.room, (self.window - length, self.opened))
                return
            if at == len(self.room):
                room, fullest = self.room.pop(0)
                start, piece = cut_at(piece, room)
                yield [*self.held.pop(fullest), start]
                length -= room
                continue
            room, best = self.room.pop(at)
            self.held[best].append(piece)
            if room == length:
                yield self.held.pop(best)
            else:
                insort(self.room, (room - length, best))
            return

    def merged(self) -> Iterator[list[Piece]]:
        """All leftovers as full sequences, the last of them cut at powers of two."""
        pieces = [p for _, at in self.room for p in self.held[at]]
        left = sum(len(p[2]) // 4 for p in pieces)
        self.room, self.held = [], {}
        while left:
            size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= size
            sequence = []
            while size:
                piece = pieces.pop()
                if len(piece[2]) // 4 > size:
                    piece, rest = cut_at(piece, size)
                    pieces.append(rest)
                size -= len(piece[2]) // 4
                sequence.append(piece)
            yield sequence


def _rows(sequences: Iterator[tuple[int | None, list[Piece]]], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row for each piece, in batches of a few megabytes."""
    names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [key_type, *[pa.int64()] * 5, pa.binary()]
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for number, sequence in sequences:
        offset = 0
        for key, start, ids, total in sequence:
            rows.append((key, start, len(ids) // 4, total, number, offset, ids))
            offset += len(ids) // 4
            size += len(ids)
        if size >= _BATCH_BYTES:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
                   ids_per_task: int = IDS_PER_TASK) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    A document is the ids of its whole text and an end id; a null text is an
    empty one.  Columns: ``key``; ``start``, the document's ids before the
    piece; ``length``; ``doc_tokens``, the length of the document; ``sequence_id``;
    ``offset`` in the sequence; ``ids``, little-endian 32-bit numbers.  Every
    sequence has ``window`` (a power of two) ids, but for the last few of
    smaller powers of two.  Rows that share a key, or have none, are
    documents of their own.  An empty table gives no row.

    Documents are packed where they are read, without a shuffle.  Only the
    windows left open move, a fixed number for each task.
    """
    key_type = docs.schema[key].dataType.simpleString()
    schema = (f"key {key_type}, start long, length long, doc_tokens long, sequence_id long,"
              " offset long, ids binary")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            for name, ids in zip(batch.column("key").to_pylist(), encoder.encode(batch.column("text"))):
                ids = np.frombuffer(ids, f"<u{encoder.width}")
                yield name, 0, np.append(ids, END_ID).astype("<u4").tobytes(), len(ids) + 1

    def stored_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            yield from zip(*[batch.column(c).to_pylist() for c in ("key", "start", "ids", "doc_tokens")])

    def packer(read, turn: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Unique over turns, tasks and sequences, and the same when a task is repeated.
            first = (turn << 57) | (TaskContext.get().partitionId() << 33)
            windows, count = OpenWindows(window, open_windows), 0

            def sequences() -> Iterator[tuple[int | None, list[Piece]]]:
                nonlocal count
                for piece in read(batches):
                    for done in windows.place(piece):
                        yield first + count, done
                        count += 1
                for done in windows.merged() if last else windows.held.values():
                    yield first + count if last else None, done
                    count += 1

            yield from _rows(sequences(), batch_key_type)
        return pack

    batch_key_type = {"bigint": pa.int64(), "int": pa.int32()}.get(key_type, pa.string())
    packed = write_once(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                        .mapInArrow(packer(documents, 0, False), schema), "packed-documents")
    complete, turn = packed.where("sequence_id IS NOT NULL"), 0
    still_open = packed.where("sequence_id IS NULL")
    left = still_open.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(1, -(-left // ids_per_task))
    while True:
        turn += 1
        packed = write_once(still_open.repartition(tasks)
                            .mapInArrow(packer(stored_pieces, turn, tasks == 1), schema), "packed-leftovers")
        complete = complete.union(packed.where("sequence_id IS NOT NULL"))
        if tasks == 1:
            return complete.withColumnRenamed("key", key)
        # Each task leaves a few windows, so far fewer tasks can pack what is left.
        still_open = packed.where("sequence_id IS NULL")
        tasks = -(-tasks // 16)
