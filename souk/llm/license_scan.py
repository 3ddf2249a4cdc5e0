"""Licence notices found by conditional compression.

A passage that repeats a licence notice compresses far better when the notice
is given to the compressor as a dictionary.  Around each word that notices
share, a window as long as each known notice is compressed with and without it;
notices that save enough are confirmed or refused by the exact differences in
wording.
"""

from __future__ import annotations

import difflib
import functools
import re
from array import array
from bisect import bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification,"
                " are permitted provided that the following conditions are met")
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and"
    " the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution.")
# What people call the licences when they say that something is under them.
_COMMON_NAMES: tuple[tuple[str, str], ...] = (
    ("MIT", "MIT License"), ("ISC", "ISC License"),
    ("Apache-2.0", "Apache 2.0 License"), ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache-2.0 License"), ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("GPL-3.0", "GNU General Public License v3.0"),
    ("GPL-2.0", "GNU General Public License v2.0"), ("GPL-3.0", "GPLv3 License"), ("GPL-2.0", "GPLv2 License"),
)
# Notices by licence, as their publishers word them; any of several may appear.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain"
                   " a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files (the \"Software\"), to deal in the Software"
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software"
                " Foundation, either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software"
                " Foundation; either version 2 of the License, or (at your option) any later version"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
            " without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies"),
    # The conditions tell the two apart; the opening alone could be of either.
    ("BSD", _BSD_OPENING),
    ("BSD-2-Clause", f"{_BSD_OPENING}: {_BSD_CONDITIONS} This software is provided by the copyright"
                     " holders and contributors \"as is\" and any express or implied warranties"),
    ("BSD-3-Clause", f"{_BSD_OPENING}: {_BSD_CONDITIONS} Neither the name of the copyright holder nor the"
                     " names of its contributors may be used to endorse or promote products derived"
                     " from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free"
                 " Software Foundation, either version 3 of the License, or (at your option) any"
                 " later version"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free"
                 " Software Foundation, either version 3 of the License, or (at your option) any"
                 " later version"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free"
                 " Software Foundation; either version 2.1 of the License, or (at your option) any"
                 " later version"),
    ("LGPL-2.0", "licensed under the GNU Lesser General Public License, version 2"),
    ("LGPL-2.0", "under the terms of the GNU Lesser General Public License as published by the Free"
                 " Software Foundation; either version 2 of the License, or (at your option) any"
                 " later version"),
    ("LGPL-2.0", "licensed under the GNU Library General Public License, version 2"),
    ("LGPL-2.0", "under the terms of the GNU Library General Public License as published by the Free"
                 " Software Foundation; either version 2 of the License, or (at your option) any"
                 " later version"),
    *((name, f"under the {called}") for name, called in _COMMON_NAMES),
    *((name, f"SPDX-License-Identifier: {name}{ending}")
      for name in ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC-BY-4.0",
                   "CC-BY-SA-4.0", "CC-BY-NC-4.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.0",
                   "LGPL-2.1", "LGPL-3.0")
      for ending in (("", "-only", "-or-later") if "GPL" in name else ("",))),
)
# Every notice has a word with one of these; they show where it would lie in a text.
_HINTS = ("licen", "permission", "redistribution")
_HINT = re.compile("|".join(f"({h})" for h in _HINTS), re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Notices that save this share of the window are compared word by word.
LEAST_SAVING = 0.2
# One wrong, missing or added word is allowed for so many words of a notice.
WORDS_PER_DIFFERENCE = 12
# Words that tell licences apart, as numbers do; none of them may differ.
_NAMING = re.compile(r"\S*\d\S*|affero|apache|attribution\S*|cc|commons|creative|general|gnu|lesser"
                     r"|library|mit|mozilla|public")

FOUND = ("array<struct<license: string, start: int, saving: double, differences: int,"
         " wording: string>>")


class NoticeBook:
    """The notices with a compressor for each."""

    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES):
        self.notices = [(name, _WORD.findall(text.lower())) for name, text in notices]
        plain = zstandard.ZstdCompressionParameters.from_level(
            9, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
            write_checksum=False, write_dict_id=False)
        self.alone = zstandard.ZstdCompressor(compression_params=plain)
        self.given = [zstandard.ZstdCompressor(
            compression_params=plain,
            dict_data=zstandard.ZstdCompressionDict(" ".join(words).encode(),
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for _, words in self.notices]
        self.distinct = [set(words) for _, words in self.notices]
        # For each hint the notices that have it, and the number of words before it.
        self.places = [[(i, k) for i, (_, words) in enumerate(self.notices)
                        for k, word in enumerate(words) if hint in word] for hint in _HINTS]

    def saving(self, notice: int, words: list[str]) -> float:
        """The share by which a notice shortens the compressed words."""
        window = " ".join(words).encode("utf-8", "replace")
        return 1 - len(self.given[notice].compress(window)) / len(self.alone.compress(window))

    @staticmethod
    def renamed(wanted: list[str], a: int, b: int, instead: list[str]) -> bool:
        """Whether other words in place of ``wanted[a:b]`` name another licence or version."""
        names = _NAMING.fullmatch
        if any(map(names, wanted[a:b])):
            return True
        beside = [bool(names(w)) for w in (*wanted[max(0, a - 1):a], *wanted[b:b + 1])]
        return bool(instead) and (beside == [True, True] or any(beside) and any(map(names, instead)))

    def differences(self, notice: int, words: list[str]) -> tuple[int, str, int, int]:
        """Words to change to get from a notice to the best place in ``words``, and its bounds.

        A difference in the licence's name or version counts as a different notice.
        """
        wanted = self.notices[notice][1]
        same = [m for m in difflib.SequenceMatcher(None, wanted, words, autojunk=False)
                .get_matching_blocks() if m.size]
        if not same:
            return len(wanted), "", 0, 0
        first = max(0, same[0].b - same[0].a)
        last = min(len(words), same[-1].b + len(wanted) - same[-1].a)
        found, steps, total = words[first:last], [], 0
        for kind, a, b, c, d in difflib.SequenceMatcher(None, wanted, found, autojunk=False).get_opcodes():
            if kind != "equal":
                total += len(wanted) if self.renamed(wanted, a, b, found[c:d]) else max(b - a, d - c)
                steps.append(f"{' '.join(wanted[a:b])} -> {' '.join(found[c:d])}")
        return total, "; ".join(steps), first, last

    def scan(self, text: str | None) -> list[tuple]:
        """Confirmed notices of a whole text, in order: (license, start, saving, differences, wording)."""
        text = text or ""
        lowered = text.lower()
        if not any(h in lowered for h in _HINTS):
            return []
        starts, every = array("q"), []
        for word in _WORD.finditer(text):
            starts.append(word.start())
            every.append(word[0].lower())
        confirmed = set()
        for hint in _HINT.finditer(text):
            at = bisect_right(starts, hint.start()) - 1
            for i, before in self.places[hint.lastindex - 1]:
                wanted = self.notices[i][1]
                length = len(wanted)
                allowed = length // WORDS_PER_DIFFERENCE
                # A short notice must be there word for word.
                if not allowed and (at < before or every[at - before] != wanted[0]):
                    continue
                low, high = max(0, at - before - allowed), at - before + length + allowed
                words = every[low:high]
                # Each word of the notice that is missing here is a difference at least.
                if words != wanted and (not allowed or len(self.distinct[i].difference(words)) > allowed):
                    continue
                saving = self.saving(i, words)
                if saving < LEAST_SAVING:
                    continue
                count, wording, first, last = self.differences(i, words)
                if count <= allowed:
                    confirmed.add((count - length, -saving, i, low + first, low + last, count, wording))
        # Each stretch of words counts for the notice that it has most words of.
        found, taken = [], bytearray(len(starts))
        for _, saving, i, first, last, count, wording in sorted(confirmed):
            if not any(taken[first:last]):
                taken[first:last] = b"\1" * (last - first)
                found.append((self.notices[i][0], starts[first], -saving, count, wording))
        return sorted(found, key=lambda x: x[1])


@functools.lru_cache(maxsize=4)
def _book(notices: tuple[tuple[str, str], ...]) -> NoticeBook:
    return NoticeBook(notices)


def license_notices(text: Column, notices: tuple[tuple[str, str], ...] = NOTICES) -> Column:
    """The licence notices of each whole text, as a :data:`FOUND` array.

    ``start`` is the character where the notice begins, ``saving`` the share of
    the compressed size there that the known wording saves, and ``wording`` lists
    the exact differences.  A null or empty text, or one without a notice, has an empty
    array; repeated notices are listed each time.
    """

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        book = _book(notices)
        names = ("license", "start", "saving", "differences", "wording")
        return pa.array([[dict(zip(names, x)) for x in book.scan(t.as_py())] for t in texts],
                        pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()),
                                            ("saving", pa.float64()), ("differences", pa.int32()),
                                            ("wording", pa.string())])))

    return scan(text)
