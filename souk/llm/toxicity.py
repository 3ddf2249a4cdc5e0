"""Toxicity scores from a linear classifier on character n-grams.

The presence of each hashed n-gram (4 and 6 characters) is scaled by its
naive Bayes log-count ratio: how much more often toxic texts have it than
others.  N-grams whose ratio could be chance count as nothing, which leaves a
few thousand telling ones.  A logistic regression is then trained on the
scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.llm.held import let_go
from souk.llm.ngrams import hashed_ngrams

LENGTHS = (4, 6)
BITS = 20
# At most this many labelled texts train the classifier.
TRAINING_TEXTS = 20_000
# A log-count ratio counts when it is this many standard errors from zero.
SIGNIFICANCE = 3.0
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """Weights of the telling n-gram buckets, in ascending bucket order."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        # One flag for each bucket sorts out most n-grams at once.
        self.telling = np.zeros(1 << BITS, dtype=bool)
        self.telling[self.buckets] = True


def _telling_features(text: str, telling: np.ndarray) -> np.ndarray:
    """Distinct buckets of the text that ``telling`` flags, ascending."""
    kept = [piece[telling[piece]] for piece in hashed_ngrams(text, LENGTHS, BITS)]
    return np.unique(np.concatenate(kept)) if kept else np.zeros(0, dtype=np.int64)


def _presence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    let_go()
    counts = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            present = np.zeros(1 << BITS, dtype=bool)
            for piece in hashed_ngrams(text.as_py(), LENGTHS, BITS):
                present[piece] = True
            counts[toxic.as_py()][present] += 1
    used = np.flatnonzero(counts.any(axis=0))
    for start in range(0, len(used), 100_000):
        at = used[start:start + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(counts[1, at]), pa.array(counts[0, at])],
            names=["bucket", "toxic", "clean"])


def _log_count_ratios(texts: DataFrame, toxic: int, clean: int,
                      significance: float) -> DataFrame:
    """``bucket`` and ``ratio`` of each n-gram that tells toxic texts from others."""
    counts = (texts.mapInArrow(_presence_counts, "bucket long, toxic long, clean long")
              .groupBy("bucket").agg((F.sum("toxic") + 1).alias("p"), (F.sum("clean") + 1).alias("q")))
    ratio = F.log(F.col("p") / F.lit(toxic + 2.0)) - F.log(F.col("q") / F.lit(clean + 2.0))
    error = F.sqrt(1 / F.col("p") + 1 / F.col("q"))
    return (counts.select("bucket", ratio.alias("ratio"), error.alias("error"))
            .where(F.abs("ratio") > significance * F.col("error")).select("bucket", "ratio"))


def _scaled(ratios: np.ndarray) -> np.ndarray:
    return ratios / max(1.0, float(np.sqrt(ratios @ ratios)))


def fit_logistic(features: list[np.ndarray], labels: list[int], ratios: np.ndarray, *,
                 rate: float = 0.5, decay: float = 1e-5,
                 passes: int = 6) -> tuple[np.ndarray, float]:
    """Logistic regression by adaptive gradient steps.

    A text is the positions of its features among ``ratios``, which scale them.
    """
    weights, seen = np.zeros(len(ratios)), np.full(len(ratios), 1e-8)
    bias, bias_seen = 0.0, 1e-8
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(features)):
            at, label = features[i], labels[i]
            values = _scaled(ratios[at])
            error = 1.0 / (1.0 + np.exp(-(weights[at] @ values + bias))) - label
            step = error * values + decay * weights[at]
            seen[at] += step * step
            weights[at] -= rate * step / np.sqrt(seen[at])
            bias_seen += error * error
            bias -= rate * error / np.sqrt(bias_seen)
    return weights, float(bias)


def _buffers(column: pa.Array) -> Iterator[memoryview]:
    """The values of a binary column, without a copy."""
    return (memoryview(value.as_buffer()) for value in column)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id",
                         training_texts: int = TRAINING_TEXTS,
                         significance: float = SIGNIFICANCE) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks toxic 1 or 0.

    At most ``training_texts`` labelled keys are used, picked by a hash of the
    key, so the frame broadcast to find their texts has a fixed bound.  The
    rarer label may fill half of it, and the bias is corrected for that.  A key
    that several documents share stands for one text, the first in order.
    Rows with a null key, text or label don't count.  With no labelled text
    the model scores every text 0.5.
    """
    known = write_once(labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1))
                       .groupBy(key).agg(F.max("toxic").cast("int").alias("toxic")), "toxicity-labels")
    count = {0: 0, 1: 0} | {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n"))
                            .collect()}
    bound = {label: max(training_texts // 2, training_texts - count[1 - label]) for label in count}
    clean_keys, toxic_keys = (known.where(F.col("toxic") == label).orderBy(F.xxhash64(key), key)
                              .limit(bound[label]) for label in (0, 1))
    picked = clean_keys.union(toxic_keys)
    texts = write_once(docs.select(key, "text").where("text IS NOT NULL")
                       .join(F.broadcast(picked), key)
                       .groupBy(key).agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")),
                       "toxicity-training")
    by_label = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = by_label.get(1, 0), by_label.get(0, 0)
    telling = (_log_count_ratios(texts.select("text", "toxic"), toxic, clean, significance)
               .toArrow().sort_by("bucket"))
    buckets, ratios = telling["bucket"].to_numpy(), telling["ratio"].to_numpy()
    model = ToxicityModel(buckets, ratios, np.zeros(len(buckets)), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model.telling)
    positions = docs.sparkSession.sparkContext.broadcast(buckets)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(positions.value, _telling_features(t.as_py(), shared.value))
                     .astype("<i4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("toxic"), pa.array(found, pa.binary())],
                names=["key", "toxic", "features"])

    # The driver holds each feature once, as four bytes of an Arrow table.
    key_type = docs.schema[key].dataType.simpleString()
    vectors = texts.mapInArrow(features, f"key {key_type}, toxic int, features binary").toArrow()
    order = vectors.select(["key"]).append_column("row", pa.array(range(len(vectors)))).sort_by("key")["row"]
    held = [np.frombuffer(b, "<i4") for c in vectors["features"].chunks for b in _buffers(c)]
    toxic_of = vectors["toxic"].to_pylist()
    model.weights, model.bias = fit_logistic([held[i] for i in order.to_pylist()],
                                             [toxic_of[i] for i in order.to_pylist()], ratios)
    # The odds among the picked texts are not those among all labelled ones.
    share = {label: min(1.0, bound[label] / max(1, count[label])) for label in count}
    model.bias -= float(np.log(share[1] / share[0]))
    return model


def toxicity_of(model: ToxicityModel, text: str | None) -> float:
    """The chance, from 0 to 1, that a whole text is labelled toxic."""
    at = np.searchsorted(model.buckets, _telling_features(text or "", model.telling))
    margin = model.weights[at] @ _scaled(model.ratios[at]) + model.bias
    return float(1.0 / (1.0 + np.exp(-margin)))


def toxicity_column(spark, model: ToxicityModel, text: Column) -> Column:
    """The toxicity score of each text; a null text is scored as an empty one.

    The broadcast model has at most ``2**BITS`` weights.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        let_go()
        return pa.array([toxicity_of(shared.value, t.as_py()) for t in texts], pa.float64())

    return score(text)
