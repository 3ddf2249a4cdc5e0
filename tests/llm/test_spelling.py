"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from souk.llm.spelling import count_words, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(counts: dict[str, int]) -> set[tuple]:
    forms, near_of = {}, {}
    for w, n in counts.items():
        near_of[w] = near = [x for x in counts if one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, len(near_of[w]), counts.get(forms[w])) for w, n in counts.items()}


def made_up_words(rnd: random.Random) -> dict[str, int]:
    """Random words and misspellings of misspellings, with counts far apart."""
    words = {"".join(rnd.choice("abcñÿ") for _ in range(rnd.randint(6, 13))): rnd.choice([3000, 40])
             for _ in range(120)}
    for _ in range(4):
        for w in list(words)[:400]:
            i = rnd.randrange(len(w) + 1)
            c = rnd.choice("abcñÿz")
            new = rnd.choice([w[:i] + c + w[i:], w[:i] + w[i + 1:], w[:i] + c + w[i + 1:]])
            if len(new) >= 6:
                words.setdefault(new, max(5, words[w] // rnd.randint(3, 9)))
    return words


def test_variants_equal_brute_force(spark):
    words = made_up_words(random.Random(7))
    # A third of the words share their first half.
    words |= {"abcabc" + "".join(random.Random(i).choices("abcdefgh", k=6)): 5 + i for i in range(300)}
    got = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert set(map(tuple, got.collect())) == brute_force(words)


def test_words_of_whole_texts(spark, odd, empty):
    texts = ["École ÉCOLES×2 maison-Maison MAISON_maison" + " straße" * 5, None, "", " \n", "maison" * 20_000]
    docs = spark.createDataFrame([(t, 1) for t in texts * 3], "text string, Text_ int")
    want = Counter(w for t in texts * 3 if t
                   for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    got = {r.word: r.n for r in count_words(docs, min_count=3).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 3}
    assert count_words(odd).count() > 0
    assert group_variants(count_words(empty)).count() == 0
