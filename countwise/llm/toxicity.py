"""Toxicity scores from a linear classifier over character n-grams.

Each feature says whether an n-gram occurs in the text, scaled by its naive Bayes
log-count ratio: how much likelier toxic texts are to have it than others. A logistic
regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.ngrams import ngram_numbers
from countwise.llm.storage import stored
from countwise.llm.words import as_bytes

SIZES = (3, 4, 5)
BITS = 18


@dataclass
class ToxicityModel:
    """``weights`` has one number per hashed n-gram, 0 where it says nothing."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        numbers = ngram_numbers(text or b"", SIZES, BITS)
        telling = np.unique(numbers[self.weights[numbers] != 0])
        return float(1 / (1 + np.exp(-(self.bias + self.weights[telling].sum()))))


def _labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``(text, toxic)`` of at most ``per_class`` documents of each label, chosen by a hash of their id."""
    known = (labels.filter("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for label in (0, 1)]
    # At most 2 * per_class rows of two numbers.
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").select(
        "text", "toxic")


def _log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram, its naive Bayes log-count ratio and how sure it is that the classes differ."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(as_bytes(batch["text"]), batch["toxic"].to_pylist()):
                counts[toxic][np.unique(ngram_numbers(text, SIZES, BITS))] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], names=["n", "other", "toxic"])

    summed = (sample.mapInArrow(count, "n long, other long, toxic long")
              .groupBy("n").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))
    found = summed.toArrow()  # at most 2 ** BITS rows
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = np.zeros((2, 1 << BITS))
    for row, name in enumerate(("other", "toxic")):
        counts[row][found["n"].to_numpy()] = found[name].to_numpy()
    n = [sizes.get(i, 0) for i in (0, 1)]
    smoothed = [(counts[i] + 1) / (n[i] + 2) for i in (0, 1)]
    pooled = (counts.sum(axis=0) + 1) / (sum(n) + 2)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / max(1, n[0]) + 1 / max(1, n[1])))
    difference = counts[1] / max(1, n[1]) - counts[0] / max(1, n[0])
    return np.log(smoothed[1] / smoothed[0]), difference / spread


def _logistic_regression(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        probe = x.T @ (share * (x @ probe))
        curvature = np.linalg.norm(probe)
        probe /= max(curvature, 1e-9)
    step = 1 / (curvature / 4 + penalty)
    at = ahead = np.zeros(x.shape[1], np.float32)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    for k in range(steps):
        error = share * (1 / (1 + np.exp(-(x @ ahead))) - y)
        new = ahead - step * (x.T @ error + shrink * ahead)
        ahead = new + k / (k + 3) * (new - at)
        at = new
    return at[:-1], float(at[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 8000, features: int = 1024,
                 penalty: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``per_class`` documents of each label are read; of several labels of one
    document the highest counts. The ``features`` n-grams whose shares differ most
    surely between the classes are kept. If a class has no document, every text
    scores 0 or 1, as the other class says; without any labels, 0.
    """
    sample = stored(_labelled_sample(docs, labels, per_class), "toxicity_sample")
    ratios, certainty = _log_count_ratios(sample)
    chosen = np.sort(np.argsort(-np.abs(certainty), kind="stable")[:features])
    chosen = chosen[certainty[chosen] != 0]
    column = np.full(1 << BITS, -1)
    column[chosen] = np.arange(len(chosen))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in as_bytes(batch["text"]):
                bits = np.zeros(features, bool)
                at = column[ngram_numbers(text, SIZES, BITS)]
                bits[at[at >= 0]] = True
                rows.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["toxic"]], names=["bits", "toxic"])

    seen = sample.mapInArrow(present, "bits binary, toxic int").toArrow()  # one bit a feature and document
    y = seen["toxic"].to_numpy()
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS), 50.0 if len(y) and y[0] == 1 else -50.0)
    bits = np.frombuffer(b"".join(seen["bits"].to_pylist()), np.uint8).reshape(len(y), -1)
    x = np.unpackbits(bits, axis=1)[:, : len(chosen)] * ratios[chosen].astype(np.float32)
    order = np.lexsort([*bits.T, y])  # sums in one order whatever order the rows came in
    fitted, bias = _logistic_regression(x[order].astype(np.float32), y[order], penalty, steps)
    weights = np.zeros(1 << BITS)
    weights[chosen] = fitted * ratios[chosen]
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) for t in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model that has not seen a fifth of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
