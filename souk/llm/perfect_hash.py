"""A minimal perfect hash over 64-bit keys, held in flat numpy arrays.

Keys that are alone at their place in a bit array are settled there; the rest
try the next, smaller array.  A key's slot is the number of settled places
before its own, so n keys fill the slots 0 to n-1.  Stored fingerprints tell
keys that were never put in from those that were, but for one in 2**32.
"""

from __future__ import annotations

import numpy as np

_SPARE = 2          # places per key
_MOST_LEVELS = 48


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers for each seed."""
    x = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of the keys it was built from to its own slot."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.words, self.fingerprints = sizes, words, fingerprints
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        bits = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct signed 64-bit numbers."""
        left, sizes, levels = keys, [], []
        while len(left):
            if len(sizes) == _MOST_LEVELS:
                raise ValueError("keys must be distinct")
            size = (_SPARE * len(left) + 63) // 64 * 64
            at = (_mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        words = np.concatenate(levels) if levels else np.zeros(0, "<u8")
        built = cls(np.array(sizes, dtype=np.int64), words, np.zeros(len(keys), np.uint32))
        if len(keys):
            built.fingerprints[built._places(keys)] = cls._fingerprint(keys)
        return built

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (_mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + self.starts[level]
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            lower = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slots[open_[hit]] = (self.before[word] + np.bitwise_count(lower))[hit]
            open_ = open_[~hit]
            if not len(open_):
                break
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key that was not put in."""
        slots = self._places(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == self._fingerprint(keys[known])
        return np.where(known, slots, -1)
