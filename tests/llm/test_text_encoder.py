"""Encoding groups of texts, against the library's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from souk.llm import text_encoder
from tests.llm.conftest import prose

# Made up for the tests: characters next to which pre-tokens end, or only seem to.
CHARACTERS = [*"ab1 2.  \n\n\t'\r'stredvml!?", "é", "я", "東", "\U0001f600", "٣", "\x00", "\x1c", "\x85",
              "\u00a0", "\u2009", "\u3000", "\u0301", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json")


@pytest.mark.parametrize("together", [1, 50, 16 << 20])
def test_ids_are_those_of_the_library(path, monkeypatch, together):
    from tokenizers import Tokenizer
    monkeypatch.setattr(text_encoder, "_TOGETHER", together)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rnd = random.Random(5)
    texts = [None, "", *("".join(rnd.choices(CHARACTERS, k=rnd.randint(0, 9))) for _ in range(3000)),
             prose(1), "x" * 5000, None]
    encoder = text_encoder.TextEncoder(path)
    for column in (pa.array(texts), pa.array(texts)[7:90], pa.array([], pa.string()), pa.array([None], pa.string())):
        got = [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in encoder.encode(column)]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]


def test_new_words_are_merged_many_at_a_time(path):
    encoder, calls = text_encoder.TextEncoder(path), []
    merge = encoder.merge
    encoder.merge = lambda written: calls.append(written) or merge(written)
    words = ["".join(random.Random(i).choices("abcdefgh", k=9)) for i in range(5000)]
    assert len(list(encoder.encode(pa.array([" ".join(words[i:i + 50]) for i in range(0, 5000, 50)])))) == 100
    assert len(calls) <= 100
