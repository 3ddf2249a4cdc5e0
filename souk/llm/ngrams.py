"""Hashed character n-grams of whole texts, computed with numpy.

An n-gram's hash grows out of that of the one a character shorter, so each
length costs a few vector operations per character.
Long texts are cut into overlapping pieces; every n-gram is seen once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PIECE = 1 << 20
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def lower_characters(text: str) -> np.ndarray:
    """Lower-cased code points, with a blank at either end; control characters are blanks."""
    raw = f" {text.lower()} ".encode("utf-32-le", "surrogatepass")
    return np.maximum(np.frombuffer(raw, dtype="<u4"), 32).astype(np.uint64)


def hashed_ngrams(text: str, lengths: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Buckets in ``[0, 2**bits)`` of the text's n-grams of the given lengths, in pieces."""
    chars = lower_characters(text)
    for start in range(0, len(chars), _PIECE):
        stop = min(start + _PIECE, len(chars))
        window = chars[start:stop + max(lengths) - 1]
        grown = window
        for n in range(1, max(lengths) + 1):
            if n > 1:
                if len(grown) < 2:
                    break
                grown = grown[:-1] * _STEP + window[n - 1:]
            if n in lengths:
                own = grown[:stop - start]
                mixed = (own ^ np.uint64(n << 60)) * _MIX
                yield (mixed >> np.uint64(64 - bits)).astype(np.int64)
