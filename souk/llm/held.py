"""Vocabularies in Python workers, which Spark reuses from one step to the next."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable

import pyarrow as pa

_held: dict[tuple[str, str], object] = {}


def give_back_memory() -> None:
    """Return freed memory to the system, which else stays with the process.

    What many small objects leave behind is kept for new ones, and counts
    towards the executor's memory until then.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)    # only some C libraries have it
    if trim is not None:
        trim(0)


def let_go() -> None:
    """Drop the vocabulary this worker still holds, in a step that needs none."""
    if _held:
        _held.clear()
        give_back_memory()


def one_at_a_time(load: Callable[[str], object]) -> Callable[[str], object]:
    """Keep what ``load`` returns for a file until any such function loads another.

    A vocabulary and what was learned with it take hundreds of megabytes, so a
    worker that goes on to the next step lets go of the last one first.
    """

    @functools.wraps(load)
    def held(path: str) -> object:
        key = (load.__qualname__, path)
        if key not in _held:
            let_go()
            _held[key] = load(path)
        return _held[key]

    return held
