"""Small made-up documents with every oddity the operators must bear."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string, size double"


def prose(seed: int, words: int = 120) -> str:
    """Made-up prose: random words of a few syllables."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("ta re mi no su ka lo".split()) for _ in range(rnd.randint(1, 3)))
                    for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, copies, a repeated row."""
    texts = [None, "", " \n\t", "one", prose(1), prose(1), prose(1) + " end", prose(2, 60_000),
             "x" * 70_000, "ärger 東京 \U0001f600   \x1c!", prose(3) + "\n" + prose(3)]
    rows = [(i, t, ("xx", "yy", None)[i % 3], ("a", "b", None)[i % 3], i, "clash", 1.5)
            for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, prose(4), None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
