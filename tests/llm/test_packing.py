"""Packing documents into sequences, against the library's ids and the rules of a sequence."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from souk.llm.packing import OpenWindows, pack_documents
from tests.llm.conftest import odd_rows


def check_sequences(rows, window):
    """Every sequence is gapless and full, but for a few of smaller powers of two."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    sizes = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        sizes.append(end)
    short = [s for s in sizes if s != window]
    assert all(s < window and s & (s - 1) == 0 for s in short) and len(short) == len(set(short))


@pytest.mark.parametrize("ids_per_task", [16_000_000, 20_000])
def test_every_id_lies_in_one_piece(spark, odd, empty, vocabularies, ids_per_task):
    from tokenizers import Tokenizer
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = pack_documents(odd, path, ids_per_task=ids_per_task).collect()
    check_sequences(rows, 1024)
    rebuilt = {}
    # Documents that share a key are told apart by their pieces: the ids of both, together.
    for r in rows:
        assert len(r.ids) == 4 * r.length
        rebuilt.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.doc_tokens))
    want = {}
    for key, text, *_ in odd_rows():
        want.setdefault(key, []).append(
            np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())
    assert set(rebuilt) == set(want)
    for key, documents in want.items():
        assert sum(len(i) for _, i, _ in rebuilt[key]) == sum(map(len, documents))
        for start, ids, total in rebuilt[key]:
            assert any(total == len(d) // 4 and d[4 * start:4 * start + len(ids)] == ids for d in documents)
    assert pack_documents(empty, path).count() == 0


def test_few_documents_are_cut():
    rnd = random.Random(3)
    windows, cuts, count = OpenWindows(1024, 64), 0, 20_000
    done = []
    for key in range(count):
        length = rnd.randint(5, 700)
        done += windows.place((key, 0, bytes(4 * length), length))
    assert len(windows.held) <= 64
    assert all(sum(len(p[2]) for p in s) == 4096 for s in done)
    cuts = sum(start > 0 for s in done for _, start, _, _ in s)
    # Each cut belongs to one completed sequence, and most sequences need none or one.
    assert cuts <= len(done)
    rest = [sum(len(p[2]) // 4 for p in s) for s in windows.merged()]
    assert all(size & (size - 1) == 0 for size in rest) and not windows.held
