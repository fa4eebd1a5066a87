"""Language identification by the nearest of several centroids per language.

A text is a vector of its character n-grams, weighted by how few documents have them
(TF-IDF) and scaled to length 1. Each language has a few centroids, found by clustering
documents of that language; the language of the centroid with the largest cosine wins.
Short texts are further from every centroid than long ones. A text much further from its
centroid than other texts of that language and about that length usually are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from countwise.llm.ngrams import LETTERS_ONLY, has_letter, ngram_numbers
from countwise.llm.storage import stored
from countwise.llm.words import as_bytes

SIZES = (1, 2, 3)
BITS = 13
UNDETERMINED = "und"
# So many languages are about as many as one broadcast should hold.
PART_LANGUAGES = 256
_ROWS = 128
# Lengths of the pieces that show how cosines depend on length; a text's class is the logarithm of its n-grams.
_PIECES = [1 << k for k in range(2, 15)]
_CLASSES = 17


@dataclass
class Centroids:
    """One row of ``vectors`` per entry of ``languages``; ``limits`` has its least accepted cosine by length class."""

    languages: list[str]
    vectors: np.ndarray
    limits: np.ndarray
    rarity: np.ndarray

    def nearest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text, the number of the nearest centroid, its cosine, and whether that is too low."""
        units, classes = unit_vectors(texts, self.rarity)
        cosines = units @ self.vectors.T
        best = cosines.argmax(axis=1)
        found = np.clip(cosines[np.arange(len(texts)), best], 0.0, 1.0)
        return best, found, found < self.limits[best, classes]


@dataclass
class LanguageModel:
    """The centroids of all languages as a table, which is read in ``parts``."""

    table: DataFrame
    parts: int
    rarity: np.ndarray

    def part(self, number: int) -> Centroids:
        rows = (self.table.filter(F.pmod(F.xxhash64("lang"), F.lit(self.parts)) == number)
                .orderBy("lang", "centroid").collect())  # a few for each of about PART_LANGUAGES languages
        vectors, limits = (np.array([np.frombuffer(r[c], np.float32) for r in rows]) for c in ("centroid", "limits"))
        return Centroids([r.lang for r in rows], vectors.reshape(len(rows), 1 << BITS),
                         limits.reshape(len(rows), _CLASSES), self.rarity)


def _numbers(text: bytes | None) -> np.ndarray:
    """N-grams of the text in lower case without digits and punctuation, which say little about language."""
    lower = (text or b"").decode("utf-8", "replace").lower().encode()
    return ngram_numbers(lower.translate(LETTERS_ONLY), SIZES, BITS)


def unit_vectors(texts: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vectors of length 1, or 0 for an empty text, and the length class of each text."""
    counts = np.stack([np.bincount(_numbers(t), minlength=1 << BITS) for t in texts])
    vectors = np.log1p(counts.astype(np.float32)) * rarity
    classes = np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9),
            np.minimum(classes, _CLASSES - 1))


def _rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every n-gram over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in as_bytes(batch["text"]):
                present = np.zeros(1 << BITS, bool)
                present[_numbers(text)] = True
                counts += present
                rows += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, 1 << BITS)), pa.array(np.concatenate(([rows], counts)))], names=["n", "docs"])

    found = docs.select("text").mapInArrow(count, "n long, docs long").groupBy("n").agg(F.sum("docs").alias("docs"))
    found = found.toArrow()  # one row per n-gram number, and the count of documents as -1
    totals = np.zeros((1 << BITS) + 1)
    totals[found["n"].to_numpy() + 1] = found["docs"].to_numpy()
    return np.log((totals[0] + 1) / (totals[1:] + 1)).astype(np.float32) + np.float32(0.1)


def cluster(vectors: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means: up to ``count`` centroids.

    Each start is the vector furthest from the starts before it, so reruns agree.
    """
    starts = [vectors.mean(axis=0)]
    for _ in range(count):
        nearest = np.max(vectors @ np.array(starts[-count:]).T, axis=1)
        starts.append(vectors[nearest.argmin()])
    centroids = np.array(starts[1:])
    for _ in range(rounds):
        owner = (vectors @ centroids.T).argmax(axis=1)
        means = np.array([vectors[owner == k].mean(axis=0) for k in range(len(centroids)) if (owner == k).any()])
        centroids = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return centroids


def length_limits(texts: list[bytes], rarity: np.ndarray, centroids: int, quantile: float, margin: float) -> np.ndarray:
    """For each length class, ``margin`` times the ``quantile`` of the cosines of texts of one language.

    The texts are cut to many lengths. Each half is compared with centroids of the
    other half, as a text is closer to a centroid that it helped to make. A class
    without texts has the limit of the next shorter one, or 0.
    """
    found: list[list[float]] = [[] for _ in range(_CLASSES)]
    halves = [texts[::2], texts[1::2]]
    for known, others in (halves, halves[::-1]) if len(texts) > 1 else ():
        vectors = cluster(unit_vectors(known, rarity)[0], min(centroids, len(known)))
        for size in _PIECES:
            pieces = [t[:size].decode("utf-8", "ignore").encode() for t in others if 2 * len(t) > size]
            pieces = [t for t in pieces if has_letter(t)]
            for at in range(0, len(pieces), _ROWS):
                units, classes = unit_vectors(pieces[at: at + _ROWS], rarity)
                for k, cosine in zip(classes, (units @ vectors.T).max(axis=1)):
                    found[k].append(cosine)
    limits = np.zeros(_CLASSES, np.float32)
    for k, cosines in enumerate(found):
        limits[k] = margin * np.quantile(cosines, quantile) if cosines else limits[max(k - 1, 0)]
    return limits


def fit_languages(docs: DataFrame, centroids: int = 3, sample: int = 600, quantile: float = 0.05,
                  margin: float = 0.5) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``); rows with a null in either of the last two are left out.

    N-gram frequencies cover all rows. About ``sample`` documents of each language,
    chosen by a hash of ``doc_id``, are clustered. A text is rejected if its cosine is
    below ``margin`` times the ``quantile`` of those of its language at that length.
    """
    docs = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    rarity = _rarity(docs)
    sizes = stored(docs.groupBy("lang").count(), "language_sizes")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = stored(docs.join(sizes, "lang").filter(chance * F.col("count") < sample)
                    .select("lang", "text"), "language_sample")

    def centre(table: pa.Table) -> pa.Table:
        texts = sorted(t for t in as_bytes(table["text"]) if has_letter(t))
        found, limits = [], b""
        if texts:
            found = cluster(unit_vectors(texts, rarity)[0], min(centroids, len(texts)))
            limits = length_limits(texts, rarity, centroids, quantile, margin).tobytes()
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()),
                         "centroid": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary()),
                         "limits": pa.array([limits] * len(found), pa.binary())})

    table = stored(chosen.groupBy("lang").applyInArrow(centre, "lang string, centroid binary, limits binary"),
                   "language_centroids")
    languages = table.select("lang").distinct().count()
    return LanguageModel(table, max(1, -(-languages // PART_LANGUAGES)), rarity)


def _compared(docs: DataFrame, centroids: Centroids) -> DataFrame:
    """``docs`` with the columns of ``identify_languages``, by these centroids only."""
    shared = docs.sparkSession.sparkContext.broadcast(centroids)
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("lang_score", DoubleType()), StructField("lang_rejected", BooleanType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for batch in batches:
            texts = as_bytes(batch["text"])
            named, scores, rejected = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            lettered = [i for i, t in enumerate(texts) if has_letter(t)]
            rejected[lettered] = False
            for at in range(0, len(lettered) if languages else 0, _ROWS):
                some = lettered[at: at + _ROWS]
                best, scores[some], rejected[some] = shared.value.nearest([texts[i] for i in some])
                for i, k in zip(some, best):
                    named[i] = languages[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, pa.string()), pa.array(scores), pa.array(rejected)],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"])

    return docs.mapInArrow(identify, schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (the cosine) and ``lang_rejected`` added, in place of such columns.

    A text that is null or has no letter is ``und``, scores 0 and is rejected. If the model
    has no language, all others are ``und`` and score 0 too, but none of them is rejected.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")
    if model.parts == 1:
        return _compared(kept, model.part(0))
    numbered = stored(kept.withColumn("row_number", F.monotonically_increasing_id()), "numbered_texts")
    texts = numbered.select("row_number", "text")
    parts = [stored(_compared(texts, model.part(k)).drop("text"), "language_scores") for k in range(model.parts)]
    best = reduce(DataFrame.union, parts).groupBy("row_number").agg(F.max(
        F.struct("lang_score", "lang_pred", "lang_rejected")).alias("best"))
    return numbered.join(best, "row_number").select(
        *[numbered[c] for c in kept.columns], "best.lang_pred", "best.lang_score", "best.lang_rejected")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that has not seen a third of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))
