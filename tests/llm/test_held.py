"""Python workers hold one vocabulary at a time."""

from __future__ import annotations

import gc
import weakref

from souk.llm.held import let_go, one_at_a_time


class Vocabulary:
    def __init__(self, path: str):
        self.path = path


@one_at_a_time
def load_words(path: str) -> Vocabulary:
    return Vocabulary(path)


@one_at_a_time
def load_ranks(path: str) -> Vocabulary:
    return Vocabulary(path)


def test_loading_another_vocabulary_frees_the_last():
    first = load_words("a")
    assert load_words("a") is first
    gone = weakref.ref(first)
    del first
    assert load_ranks("a").path == "a" and gone() is None


def test_a_step_without_a_vocabulary_frees_it():
    gone = weakref.ref(load_words("b"))
    let_go()
    let_go()
    gc.collect()
    assert gone() is None and load_words("b").path == "b"
