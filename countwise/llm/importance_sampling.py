"""Drawing documents so that the draw resembles a target collection.

Texts are bags of hashed features, runs of consecutive words. How much likelier a bucket
of features is in the target than in the documents is its gain, and a document weighs
as much as its features gain on average. With Gumbel noise added to the weights, the
highest scores are a draw without replacement in proportion to the weights.

The bucket of a feature is its CRC-32 modulo the number of buckets. Distinct features of
equal length form a matrix of bytes, whose checksums are updated together column by column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.storage import stored
from countwise.llm.words import as_bytes
from countwise.operators.ordered import whole_table_totals

# Digits, small letters and all bytes from 128 stay, capitals become small, the rest separates words.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper()
                    else 32 for c in range(256))
_PIECE = 1 << 20


def _crc_steps() -> np.ndarray:
    """What each byte value adds to a CRC-32 (the reflected polynomial of ISO 3309)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def crc32_by_length(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature, all of one length at a time."""
    alike = defaultdict(list)
    for at, feature in enumerate(features):
        alike[len(feature)].append(at)
    sums = np.zeros(len(features), np.uint32)
    for length, members in alike.items():
        matrix = np.frombuffer(b"".join([features[at] for at in members]), np.uint8).reshape(len(members), length)
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _STEPS[(crc ^ column) & 0xFF] ^ crc >> np.uint32(8)
        sums[members] = ~crc
    return sums


def _pieces(texts: list[bytes | None], longest: int) -> Iterator[tuple[list[tuple[int, int, int]], list[bytes]]]:
    """Features of about a megabyte of text at a time, and of each text its number, words and features there.

    A longer text is cut between words, and its next piece starts with the words that
    features across the cut need.
    """
    shares, features, held = [], [], 0
    for at, text in enumerate(texts):
        text, start, before = text or b"", 0, []
        while start < len(text):
            end = start + _PIECE
            while end < len(text) and _WORD_BYTES[text[end]] != 32:
                end += 1
            words = before + text[start:end].translate(_WORD_BYTES).split()
            known = len(features)
            for size in range(1, longest + 1):
                firsts = range(max(0, len(before) - size + 1), len(words) - size + 1)
                features += words[len(before):] if size == 1 else [b" ".join(words[i:i + size]) for i in firsts]
            shares.append((at, len(words) - len(before), len(features) - known))
            held, start, before = held + end - start, end, words[len(words) - longest + 1:] if longest > 1 else []
            if held >= _PIECE:
                yield shares, features
                shares, features, held = [], [], 0
    if shares:
        yield shares, features


def _bucketed(texts: list[bytes | None], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As :func:`_pieces`, with the bucket of each feature in place of the feature."""
    for shares, features in _pieces(texts, longest):
        distinct = list(set(features))
        bucket = dict(zip(distinct, (crc32_by_length(distinct) % np.uint32(buckets)).tolist()))
        yield np.array(shares, np.int64), np.fromiter(map(bucket.__getitem__, features), np.int64, len(features))


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in _bucketed(as_bytes(batch["text"]), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    # One row for each bucket.
    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    total[summed[0].to_numpy()] = summed[1].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target, one added to each count."""
    n, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(documents.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def sample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                   buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every row of ``docs`` (``doc_id``, ``text``).

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are drawn:
    those with the highest scores, ties going to smaller ids. They are ranked from 1, and
    ``rank`` is null for the others. Words are runs of letters and digits in lower case,
    where every character beyond ASCII counts as a letter; features are runs of 1 to
    ``longest`` words. A null or empty text has no feature and a weight of 0. Repeated rows
    are rows of their own, each with a rank. A row without an id scores below any other.
    ``target`` (``text``) may be empty; all rows of both tables are counted.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, words, sizes = np.zeros((3, batch.num_rows), np.int64)
            for shares, found in _bucketed(as_bytes(batch["text"]), longest, buckets):
                running = np.concatenate(([0], np.cumsum(gains[found])))
                ends = np.cumsum(shares[:, 2])
                np.add.at(sums, shares[:, 0], running[ends] - running[ends - shares[:, 2]])
                np.add.at(words, shares[:, 0], shares[:, 1])
                np.add.at(sizes, shares[:, 0], shares[:, 2])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")
    able = F.coalesce((F.col("n_words") >= least_words).cast("int"), F.lit(0))
    draw = scored.agg(F.sum(able)).first()[0] or 0
    ranked = whole_table_totals(scored.withColumn("able", able), order=[
        F.desc("able"), F.desc_nulls_last("score"), F.asc_nulls_last("doc_id"), F.col("weight"), F.col("n_features")],
        position="place")
    drawn = (F.col("able") == 1) & (F.col("place") <= draw * percent // 100)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(drawn, F.col("place")).cast("long").alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the texts of the benchmark."""
    return sample_towards(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank")
