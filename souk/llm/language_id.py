"""Language identification by sparse logistic regression on character n-grams.

A text becomes a TF-IDF vector of hashed character n-grams (lengths 1 to 3).
A multinomial logistic regression is trained on it with the
follow-the-regularised-leader rule under an elastic-net penalty, which keeps
most weights at exactly zero, and a temperature fitted on texts the training
did not see turns its margins into calibrated probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.common import uniform_hash
from souk.llm.ngrams import hashed_ngrams

UNDETERMINED = "und"
LENGTHS = (1, 2, 3)
BITS = 15
# At most about this many labelled texts of each language train the model;
# document frequencies always come from every labelled text.
TEXTS_PER_LANGUAGE = 1500


@dataclass
class LanguageModel:
    """Weights (languages x n-gram buckets) already multiplied by the IDF."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _counts(text: str) -> np.ndarray:
    total = np.zeros(1 << BITS, dtype=np.int64)
    for piece in hashed_ngrams(text, LENGTHS, BITS):
        total += np.bincount(piece, minlength=1 << BITS)
    return total


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << BITS, dtype=np.int64)
    for batch in batches:
        for text in batch.column("text"):
            seen += _counts(text.as_py()) > 0
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])],
                                     names=["bucket", "texts"])


def _sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        where, values = [], []
        for text in batch.column("text"):
            counts = _counts(text.as_py())
            used = np.flatnonzero(counts)
            where.append(used.astype("<i4").tobytes())
            values.append(counts[used].astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("calibrates"),
             pa.array(where, pa.binary()), pa.array(values, pa.binary())],
            names=["lang", "calibrates", "buckets", "counts"])


def _unit(where: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = counts * idf[where]
    norm = np.sqrt(weighted @ weighted)
    return weighted / norm if norm > 0 else weighted


def _softmax(margins: np.ndarray) -> np.ndarray:
    grown = np.exp(margins - margins.max())
    return grown / grown.sum()


def follow_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int,
                              width: int, *, rate: float = 0.5, smoothing: float = 1.0,
                              l1: float = 0.02, l2: float = 0.01,
                              passes: int = 4) -> np.ndarray:
    """Train multinomial weights on sparse ``(buckets, values, class)`` rows.

    The last bucket is the bias.  Rows are visited in a fixed shuffled order.
    """
    z = np.zeros((classes, width))
    squares = np.zeros((classes, width))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[:, at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0.0)
        return -shrunk / ((smoothing + np.sqrt(squares[:, at])) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            w = weights(at)
            error = _softmax(w @ values)
            error[label] -= 1.0
            gradient = np.outer(error, values)
            before = squares[:, at]
            after = before + gradient * gradient
            z[:, at] += gradient - (np.sqrt(after) - np.sqrt(before)) / rate * w
            squares[:, at] = after
    return weights(slice(None))


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the margins that gives these labels the highest likelihood.

    Searched between 1/20 and 20 by golden section on the logarithm.
    """
    if not len(labels):
        return 1.0

    def loss(log_t: float) -> float:
        scaled = margins / np.exp(log_t)
        top = scaled.max(axis=1)
        spread = top + np.log(np.exp(scaled - top[:, None]).sum(axis=1))
        return float((spread - scaled[np.arange(len(labels)), labels]).mean())

    low, high, ratio = -3.0, 3.0, (5 ** 0.5 - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        if loss(a) < loss(b):
            high = b
        else:
            low = a
    return float(np.exp((low + high) / 2))


def train_language_model(labelled: DataFrame,
                         texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on ``text`` and ``lang``; rows where either is null don't count.

    Document frequencies cover every labelled row.  The regression is fitted
    on at most about ``texts_per_language`` texts of each language, picked by a
    hash of the text and each used once, however many copies it has; a language
    with fewer distinct texts uses them all.  A fifth only fit the temperature.  Without any labelled row there is no
    model (``None``).
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    per_language = {r.lang: r for r in labelled.groupBy("lang")
                    .agg(F.count("*").alias("rows"), F.count_distinct(F.xxhash64("text")).alias("texts"))
                    .collect()}
    if not per_language:
        return None
    languages = sorted(per_language)
    frequencies = (labelled.select("text")
                   .mapInArrow(_document_frequencies, "bucket long, texts long")
                   .groupBy("bucket").agg(F.sum("texts").alias("texts")).collect())
    total = sum(r.rows for r in per_language.values())
    idf = np.full(1 << BITS, np.log(1.0 + total) + 1.0)
    for row in frequencies:
        idf[row.bucket] = np.log((1.0 + total) / (1.0 + row.texts)) + 1.0

    share = F.create_map(*[F.lit(x) for lang in languages for x in
                           (lang, min(1.0, texts_per_language / per_language[lang].texts))])
    picked = (labelled
              .where(uniform_hash(F.col("text")) < share[F.col("lang")])
              .dropDuplicates()
              .withColumn("calibrates", F.xxhash64("text", F.lit(1)) % 5 == 0))
    vectors = picked.mapInArrow(
        _sparse_vectors, "lang string, calibrates boolean, buckets binary, counts binary")
    number = {lang: i for i, lang in enumerate(languages)}
    bias = 1 << BITS
    train, calibrate = [], []
    # The order of training must not depend on the order of tasks.
    for row in sorted(vectors.collect(), key=lambda r: (r.lang, r.buckets, r.counts)):
        at = np.frombuffer(row.buckets, "<i4")
        values = _unit(at, np.frombuffer(row.counts, "<f4").astype(float), idf)
        (calibrate if row.calibrates else train).append(
            (np.append(at, bias), np.append(values, 1.0), number[row.lang]))
    train = train or calibrate
    weights = follow_regularised_leader(train, len(languages), bias + 1)
    margins = np.array([weights[:, at] @ values for at, values, _ in calibrate])
    temperature = fit_temperature(margins, np.array([label for _, _, label in calibrate]))
    return LanguageModel(languages, idf, weights[:, :bias] * idf, weights[:, bias], temperature)


_ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def predict_language(model: LanguageModel | None, text: str | None) -> tuple[str, float]:
    """The likeliest language of a whole text and its calibrated probability."""
    if model is None or text is None or not has_letter(text):
        return UNDETERMINED, 0.0
    counts = _counts(text)
    at = np.flatnonzero(counts)
    tf = counts[at].astype(float)
    norm = np.sqrt(np.square(tf * model.idf[at]).sum())
    chances = _softmax((model.weights[:, at] @ tf / norm + model.bias) / model.temperature)
    best = int(chances.argmax())
    return model.languages[best], float(chances[best])


def language_column(spark, model: LanguageModel | None, text: Column) -> Column:
    """A struct ``(lang, score)`` for each text; the model is broadcast.

    Its size is fixed by the number of buckets and languages.  A text that is
    null or has no letter gets ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [predict_language(shared.value, t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()),
             pa.array([x[1] for x in found], pa.float64())], names=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``language`` predicted from the text alone.

    ``labelled`` has the columns ``text`` and ``lang`` to learn from.  Every
    row of ``docs`` is kept; a column named ``language`` is replaced.
    """
    model = train_language_model(labelled)
    return docs.withColumn("language", language_column(docs.sparkSession, model, docs["text"]))
