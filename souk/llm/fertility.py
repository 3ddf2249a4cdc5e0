"""Quality rules from tokeniser fertility.

A public subword vocabulary is a yardstick for ordinary writing.  Text it was
not made for (symbol soup, shouting, word salad) breaks into many short
pieces, falls back to raw bytes or repeats few tokens.  Each document gets
its characters per token, byte-fallback share and token entropy; a document
outside the band of its language on any of them is rejected.  A document
without a language is judged by its script instead.  None of the figures has a
trend with length, but short texts vary more, so a band narrows with the square
root of the number of words.
"""

from __future__ import annotations

from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.llm.common import ASCII_BLANKS, free_name
from souk.llm.held import one_at_a_time

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# How far a band reaches from the median of its language: so many times the median
# deviation at the document's length, and at least the second number at any length.
REACH = {"chars_per_token": (8.0, 0.3), "byte_share": (8.0, 0.05), "token_entropy": (6.0, 0.2)}
# Token entropy is the mean over windows of this many tokens.  A text that passes the
# base rules has as many.
ENTROPY_WINDOW = 50
_CACHED_WORDS = 500_000

STATS = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long,"
         " n_repeat_words: long, n_tokens: long, chars_per_token: double,"
         " byte_share: double, token_entropy: double>")


class WordTokens(dict):
    """Number of each word seen, with the word's tokens in one flat array.

    Words are numbered as they are looked up and tokenised together when
    :meth:`settle` is called.  The vocabulary never joins tokens across
    blanks, so a text's tokens are those of its words.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i)
                                 for i in range(self.model.get_piece_size())])
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.waiting: list[bytes] = []
        self.tokens = np.zeros(1 << 16, dtype=np.int32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)
        self.settled = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.waiting.append(word)
        return number

    def settle(self) -> None:
        if not self.waiting:
            return
        found = self.model.encode([w.decode("utf-8", "replace") for w in self.waiting],
                                  num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        used = int(self.ends[self.settled - 1]) if self.settled else 0
        ends = used + np.cumsum(lengths)
        total, count = int(ends[-1]), self.settled + len(found)
        if total > len(self.tokens):
            self.tokens = np.concatenate([self.tokens, np.zeros(total, np.int32)])
        if count > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(count, np.int64)])
        self.tokens[used:total] = np.fromiter((t for ids in found for t in ids), np.int32,
                                              total - used)
        self.ends[self.settled:count] = ends
        self.settled, self.waiting = count, []

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """Tokens of a sequence of word numbers."""
        ends = self.ends[numbers]
        starts = np.where(numbers > 0, self.ends[numbers - 1], 0)
        lengths = ends - starts
        before = np.cumsum(lengths) - lengths
        return self.tokens[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


@one_at_a_time
def _word_tokens(model_file: str) -> WordTokens:
    return WordTokens(model_file)


def repeated_words(numbers: np.ndarray, window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    if len(numbers) <= window:
        return 0
    runs = numbers
    for k in range(1, window):
        if int(runs.max() + 1) * int(numbers.max() + 1) >= 1 << 62:
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs[:-1] * int(numbers.max() + 1) + numbers[k:]
    ordered = np.sort(runs)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    near = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
    at = np.flatnonzero(twice[near] == runs)
    covered = np.zeros(len(numbers), dtype=bool)
    for k in range(window):
        covered[at + k] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(ASCII_BLANKS)]
    return len(lines) - len(set(lines))


def window_entropy(tokens: np.ndarray, window: int = ENTROPY_WINDOW) -> float:
    """Mean entropy in bits of the tokens in each window of a text.

    The last window ends with the text and may overlap the one before it.  A
    shorter text is one window.
    """
    count = len(tokens)
    if count > window and count % window:
        tokens = np.concatenate([tokens[:count - count % window], tokens[-window:]])
    places = np.arange(len(tokens)) // window * (int(tokens.max()) + 1)
    repeats = np.unique(places + tokens, return_counts=True)[1]
    return float(np.log2(min(count, window)) - (repeats * np.log2(repeats)).sum() / len(tokens))


def measure(text: str | None, table: WordTokens) -> tuple:
    """The figures of :data:`STATS` for one whole text; a null text has no word."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    if not words:
        return (0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0, None, None, None)
    if len(table) > _CACHED_WORDS:
        table.forget()
    numbers = np.fromiter(map(table.__getitem__, words), np.int64, len(words))
    table.settle()
    tokens = table.of(numbers)
    word_chars = len(text) - sum(map(text.count, ASCII_BLANKS))
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), repeated_lines(text),
            repeated_words(numbers), len(tokens), word_chars / max(1, len(tokens)),
            float(table.is_byte[tokens].mean()) if len(tokens) else 0.0,
            window_entropy(tokens) if len(tokens) else 0.0)


def fertility_stats(text: Column, model_file: str) -> Column:
    """A :data:`STATS` struct for each text, under the given vocabulary file."""

    @F.arrow_udf(STATS)
    def stats(texts: pa.Array) -> pa.Array:
        table = _word_tokens(model_file)
        rows = [measure(t.as_py(), table) for t in texts]
        kinds = [pa.int64()] * 6 + [pa.float64()] * 3
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "n_tokens", "chars_per_token", "byte_share", "token_entropy"]
        return pa.StructArray.from_arrays(
            [pa.array(list(map(itemgetter(i), rows)), kind) for i, kind in enumerate(kinds)],
            names=names)

    return stats(text)


def base_failed(stats: Column) -> Column:
    """Too short to judge, or mostly repeated."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))


# Scripts told apart for texts without a language, by their Unicode names.
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hangul", "Thai")


def writing_group(text: Column, lang: Column) -> Column:
    """The language, or for a missing one the script with the most letters."""
    counts = [F.struct(F.regexp_count(text, F.lit(rf"\p{{Is{s}}}")).alias("n"),
                       F.lit(f"script:{s}").alias("name")) for s in SCRIPTS]
    return F.when(lang.isNotNull(), lang.cast("string")).otherwise(
        F.coalesce(F.greatest(*counts)["name"], F.lit("script:none")))


def rejection_bands(stats: DataFrame) -> DataFrame:
    """``writing_group`` and a map ``bands`` from each figure to ``centre`` and ``spread``.

    ``stats`` has ``writing_group``, ``stats`` and ``text_hash``.  The centre is the
    median of all distinct texts that pass the base rules, so that copies can't
    narrow a band to their own figures.  The spread is the median distance
    from it, times the square root of the number of words.  Figures are
    rounded and counted first, so a large language is a short table.
    """
    def medians(rows: DataFrame, value: Column, places: int, name: str) -> DataFrame:
        counted = rows.groupBy("writing_group", "name", F.round(value, places).alias("value")).count()
        return (counted.groupBy("writing_group", "name")
                .agg(F.expr("percentile(value, 0.5D, count)").alias(name)))

    figures = F.array(*[F.struct(F.lit(name).alias("name"), F.col("stats")[name].alias("value"))
                        for name in REACH])
    rows = (stats.where(~base_failed(F.col("stats")))
            .groupBy("writing_group", "text_hash").agg(F.first("stats").alias("stats"))
            .select("writing_group", F.col("stats.n_words").alias("n_words"), F.inline(figures)))
    centres = write_once(medians(rows, F.col("value"), 3, "centre"), "band-centres")
    apart = F.abs(F.col("value") - F.col("centre")) * F.sqrt("n_words")
    spreads = medians(rows.join(centres, ["writing_group", "name"]), apart, 2, "spread")
    return (centres.join(spreads, ["writing_group", "name"]).groupBy("writing_group")
            .agg(F.map_from_entries(F.collect_list(F.struct("name", F.struct("centre", "spread"))))
                 .alias("bands")))


def judge_documents(docs: DataFrame, model_file: str, *, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fertility`` (its figures), ``base_failed`` and ``kept``.

    ``docs`` has ``text`` and ``lang``; every row gets a verdict, and columns
    of those three names are replaced.  The figures are stored once with the
    rows (without ``text`` unless ``keep_text``), and the bands come from what
    was stored.  They are broadcast, one row for each language or script.
    Null, empty and short texts fail the base rules.
    """
    stats, group = free_name(docs, "fertility_stats"), free_name(docs, "writing_group")
    text_hash = free_name(docs, "text_hash")
    rows = docs.withColumns({group: writing_group(docs["text"], docs["lang"]),
                             stats: fertility_stats(docs["text"], model_file),
                             text_hash: F.xxhash64(docs["text"])})
    stored = write_once(rows if keep_text else rows.drop("text"), "fertility")
    bands = write_once(rejection_bands(stored.select(F.col(group).alias("writing_group"),
                                                     F.col(stats).alias("stats"),
                                                     F.col(text_hash).alias("text_hash"))), "bands")
    judged = stored.join(bands, stored[group] == bands["writing_group"], "left")
    inside = F.lit(True)
    for name, (times, least) in REACH.items():
        band = bands["bands"][name]
        reach = F.greatest(times * band["spread"] / F.sqrt(stored[stats]["n_words"]), F.lit(least))
        inside &= F.abs(stored[stats][name] - band["centre"]) <= reach
    failed = base_failed(stored[stats])
    kept = [c for c in stored.columns if c not in (stats, group, text_hash, "fertility", "base_failed", "kept")]
    return judged.select(*[stored[c] for c in kept], stored[stats].alias("fertility"),
                         failed.alias("base_failed"),
                         (~failed & F.coalesce(inside, F.lit(False))).alias("kept"))
