"""Token ids of whole texts under a byte-level BPE vocabulary of the tokenizers library.

Many texts are cut at once, in their bytes, wherever the split pattern of these
vocabularies cuts them for certain.  The parts recur far more often than texts
do: each distinct one is merged once for all texts of a group, and those of
the last few groups are remembered.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from souk.llm.held import one_at_a_time
from souk.llm.rank_queue_bpe import SPLIT_PATTERN

# Bytes of text in a group, besides its last text; larger groups repeat less work and take more memory.
_TOGETHER = 16 << 20
# Remembered parts for each distinct one of a group; looking them up takes time for each.
_REMEMBERED = 3
# Pre-tokens in one call of the library.
_IN_A_CALL = 64
# Stands between pre-tokens: no UTF-8 text has this byte, so no merge takes it in.
_APART = 0xFF

# What a byte says of its character.  Of the others, some begin or continue a blank.
_OTHER, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _NOT_BLANK, _SPACE, _BLANK = range(8)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[[*b"0123456789"]] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
_KIND[ord("'")] = _APOSTROPHE
_KIND[0xC3:0xE1] = _KIND[0xE4:0xF5] = _NOT_BLANK    # first bytes of longer characters
_KIND[ord(" ")] = _SPACE
_KIND[9:14] = _BLANK
# Kinds between which a pre-token always ends.  An apostrophe may take letters after it.
_ENDS = np.zeros((8, 8), bool)
_ENDS[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE, _SPACE, _BLANK]] = True
_ENDS[_DIGIT, [_LETTER, _SIGN, _APOSTROPHE, _SPACE, _BLANK]] = True
_ENDS[_SIGN, [_LETTER, _DIGIT, _SPACE, _BLANK]] = True
_ENDS[_BLANK, _LETTER:_SPACE] = True
# Parts with such bytes may hold several pre-tokens.
_UNSURE = np.isin(_KIND, [_OTHER, _APOSTROPHE, _NOT_BLANK])

# Byte-level vocabularies write a printable byte as itself and the n-th other one as 256 + n.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_CHARACTER_OF_BYTE = np.arange(256, dtype="<u2")
_CHARACTER_OF_BYTE[[b for b in range(256) if b not in _PRINTABLE]] = 256 + np.arange(256 - len(_PRINTABLE))


def _content(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of large strings or binaries, and where each value starts and the last ends."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _array(kind: pa.DataType, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def _put_together(parts: pa.Array, which: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One value for each run of ``which`` between two ``bounds``: the parts it names, in a row."""
    data, ends = _content(parts.take(pa.array(which)))
    return _array(parts.type, data, ends[bounds])


def certain_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at ends of pre-tokens, and the number of parts before each text and after the last.

    A part without unsure bytes is one pre-token.
    """
    data, bounds = _content(texts)
    kind = _KIND[data]
    starts = np.zeros(len(data) + 1, bool)
    # The last blank before something else stands alone or, a space, with what follows.
    starts[:-2] = (kind[:-1] >= _SPACE) & (kind[1:] > _OTHER) & (kind[1:] < _SPACE)
    starts[np.maximum(bounds[1:] - 1, 0)] = False
    starts[1:-1] |= _ENDS.ravel()[kind[:-1] << 3 | kind[1:]]
    starts[bounds] = True
    at = np.flatnonzero(starts)
    return _array(pa.large_string(), data, at), np.searchsorted(at, bounds)


class TextEncoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = tokenizer.model.tokenize
        self.apart = tokenizer.token_to_id(chr(_CHARACTER_OF_BYTE[_APART]))
        if self.apart is None:
            raise ValueError(f"{tokenizer_file} is no byte-level vocabulary")
        # Bytes of one id: two are enough for a small vocabulary.
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.most_known = 0

    def _merged(self, pieces: pa.Array) -> pa.Array:
        """Ids of each pre-token."""
        data, bounds = _content(pieces)
        count = len(pieces)
        spaced = np.full(len(data) + count, _APART, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(count), np.diff(bounds))] = data
        written, ends = _CHARACTER_OF_BYTE[spaced], bounds + np.arange(count + 1)
        ids = array("I")
        for first in range(0, count, _IN_A_CALL):
            part = written[ends[first]:ends[min(first + _IN_A_CALL, count)]]
            ids.extend([t.id for t in self.merge(part.tobytes().decode("utf-16-le"))])
        ids = np.frombuffer(ids, np.uint32)
        apart = ids == self.apart
        ends = np.flatnonzero(apart) - np.arange(count)
        return _array(pa.large_binary(), ids[~apart].astype(f"<u{self.width}").view(np.uint8),
                      self.width * np.append(0, ends))

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        """Ids of each part; those with unsure bytes are split further."""
        data, bounds = _content(parts)
        before = np.append(0, np.cumsum(_UNSURE[data]))[bounds]
        unsure = before[1:] > before[:-1]
        split = [self.split(part) for part in parts.filter(pa.array(unsure)).to_pylist()]
        pieces = pa.concat_arrays([parts.filter(pa.array(~unsure)),
                                   pa.array(chain.from_iterable(split), pa.large_string())]).dictionary_encode()
        counts = np.ones(len(parts), np.int64)
        counts[len(parts) - len(split):] = [len(s) for s in split]
        ids = _put_together(self._merged(pieces.dictionary), pieces.indices.to_numpy(),
                            np.append(0, np.cumsum(counts)))
        # Sure parts came first.
        return ids.take(pa.array(np.argsort(np.argsort(unsure, kind="stable"))))

    def _remembered_ids(self, parts: pa.Array) -> pa.Array:
        """Ids of distinct parts, most of which earlier groups may have had."""
        at = pc.index_in(parts, self.known)
        new = at.is_null()
        place = at.fill_null(0).to_numpy().copy()
        place[new.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(at.null_count)
        new = parts.filter(new)
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids = pa.concat_arrays([self.known_ids, self._part_ids(new)])
        ids = self.known_ids.take(pa.array(place))
        # One small group between large ones doesn't end the memory; several do.
        self.most_known = max(_REMEMBERED * len(parts), self.most_known * 3 // 4)
        if len(self.known) > self.most_known:
            self.known, self.known_ids = parts, ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each whole text as little-endian numbers of ``width`` bytes; null as empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, bounds = _content(texts)
        # Groups of about one size, so that no small one is left over.
        groups = max(1, -(-int(bounds[-1]) // _TOGETHER))
        cuts = np.searchsorted(bounds, np.arange(1, groups) * bounds[-1] // groups)
        for first, last in pairwise(np.unique([0, *cuts, len(texts)]).tolist()):
            parts, numbers = certain_parts(texts[first:last])
            distinct = parts.dictionary_encode()
            ids = _put_together(self._remembered_ids(distinct.dictionary), distinct.indices.to_numpy(), numbers)
            yield from ids.to_pylist()


@one_at_a_time
def load_encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)
