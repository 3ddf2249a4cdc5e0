"""Spelling variants: words one edit apart, and the common form each stands for.

Near words are found with asymmetric chunks.  One word of a pair gives disjoint
chunks, its halves; the other gives the parts of itself, by position, that could
be such a chunk.  One edit leaves a half intact, in place or shifted by one, so
the pair meets in a join on that chunk.  Common halves (`-tion`, `inter-`) would
gather thousands of words, so the rule is used twice: the damaged half again has
two chunks, one of them intact.  Each pair that meets is then verified.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# How many times as common as a word its standard form must be.
MIN_RATIO = 5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, *, text: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and how often it occurs (``n``), for long enough and common enough words.

    Words are runs of Latin letters of whole texts; only A to Z are lower-cased.
    Null and empty texts have none.
    """
    words = F.regexp_extract_all(F.translate(F.col(text), _CAPITALS, _CAPITALS.lower()), F.lit(WORD), 0)
    long_enough = F.filter(words, lambda w: F.length(w) >= min_letters)
    return (docs.select(F.explode(long_enough).alias("word")).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _kept_parts(letters: Column) -> list[tuple[Column, Column]]:
    """Lengths of the start and the end that one edit may leave of a word of ``letters``.

    Cut in four parts, the edit hits the last, third, second or first of them.
    """
    half = F.floor(letters / 2)
    first, third = F.floor(half / 2), F.floor((letters - half) / 2)
    none = F.lit(0)
    return [(half + third, none), (half, letters - half - third), (first, letters - half),
            (none, letters - first)]


def _part(word: Column, kept: tuple[Column, Column]) -> Column:
    start, end = (n.cast("int") for n in kept)
    return F.concat(F.substring(word, F.lit(1), start), F.lit(" "),
                    F.substring(word, F.length(word) - end + 1, end))


def _chunks(words: DataFrame, of_letters: list[Column], prefix: str) -> DataFrame:
    """The chunks of each word, seen as a variant of words of each given length."""
    chunks = [F.struct(F.xxhash64(letters, F.lit(which), _part(F.col("word"), kept)).alias("chunk"),
                       F.lit(which).alias("which"))
              for letters in of_letters for which, kept in enumerate(_kept_parts(letters))]
    return words.select(F.col("word").alias(prefix), F.col("n").alias(f"{prefix}_n"),
                        F.inline(F.array(*chunks)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced letter apart, in both orders.

    ``words`` has distinct ``word`` and ``n``; the result ``a``, ``a_n``, ``b``, ``b_n``.
    """
    letters = F.length("word")
    short = _chunks(words, [letters], "a")
    other = _chunks(words, [letters, letters - 1], "b").drop("which")
    a, b = F.col("a"), F.col("b")
    in_order = (F.length(a) < F.length(b)) | (a < b)
    # A pair may share several chunks; it counts where the first of them meets.
    first = F.coalesce(*[F.when(_part(a, kept) == _part(b, kept), which)
                         for which, kept in enumerate(_kept_parts(F.length(a)))])
    found = (short.join(other, "chunk").where(in_order & (F.levenshtein(a, b, 1) == 1))
             .where(first == F.col("which")))
    flipped = F.struct(b.alias("a"), F.col("b_n").alias("a_n"), a.alias("b"), F.col("a_n").alias("b_n"))
    return found.select(F.inline(F.array(F.struct("a", "a_n", "b", "b_n"), flipped)))


def group_variants(words: DataFrame, *, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each word.

    The form of a word is its near word of largest ``n`` (of equals the first in
    code-point order), if that is at least ``min_ratio`` times as common as the
    word; else null.  The root is where following the forms ends, the word
    itself if it has none.  ``words`` has distinct ``word`` and ``n``.
    """
    words = write_once(words.select("word", "n"), "words")
    near = near_words(words).groupBy("a").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), "b")).alias("best"))
    best_n = -F.col("best.rank")
    has_form = best_n >= min_ratio * F.col("n")
    found = write_once(
        words.join(near, words["word"] == near["a"], "left")
        .select("word", F.when(has_form, F.col("best.b")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, best_n).alias("form_n")),
        "word-forms")
    # Each step is min_ratio times as common, so the longest way there is known;
    # every turn doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, min_ratio)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = write_once(roots.join(ahead, "root", "left")
                           .select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
