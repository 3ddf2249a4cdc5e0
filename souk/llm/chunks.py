"""Cutting a text at blanks where byte-level BPE vocabularies cut it as well.

Their split patterns attach at most one space to what follows it and keep
other blanks apart, so a text's tokens are those of its chunks.  Chunks recur
far more often than texts, which makes remembering their ids worthwhile.
"""

from __future__ import annotations

import re

import regex

_USUAL = re.compile(r" ?\S+|\s+(?!\S)|\s+").findall
# Python counts these four as blanks, Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]").search
_UNICODE = regex.compile(r" ?\P{White_Space}+|\p{White_Space}+(?!\P{White_Space})"
                         r"|\p{White_Space}+").findall


def blank_chunks(text: str) -> list[str]:
    """The chunks of ``text``, in order; joined they are the text again."""
    return _UNICODE(text) if _SEPARATORS(text) else _USUAL(text)
