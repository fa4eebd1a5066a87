"""Dealing documents into shards that are equal in bytes, tokens and rows at once.

Documents with the same text form a group and stay together. Small groups are bundled
by a hash, so that a bounded number of bundles and large groups are placed, however
many documents there are. Each goes, largest first, where the dot product of its
bytes, tokens and rows with what the shard still lacks of them is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.storage import stored
from countwise.llm.words import text_words
from countwise.operators.ordered import running_totals

_MEASURES = ("size", "tokens", "rows")
# Where no placing balances all three, bytes come first.
_WEIGHTS = np.array([4.0, 1.0, 1.0])


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``loads``, whose columns are what is to be balanced."""
    shares = loads / np.maximum(loads.sum(axis=0), 1)
    lacking = np.full((shards, loads.shape[1]), 1 / shards)
    placed = np.zeros(len(loads), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        placed[i] = np.argmax(lacking @ (_WEIGHTS * shares[i]))
        lacking[placed[i]] -= shares[i]
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, bundles: int = 4096) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's length in UTF-8 plus 1 and 1 for null, which counts as an
    empty text. ``slot`` numbers the rows of a shard from 0. Groups of the same text share a shard,
    unless a group exceeds a fair share of any measure: then it is cut in even pieces.
    The driver places at most ``bundles`` bundles and about three times as many groups.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.size(text_words(text)).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.xxhash64(text).alias("content")), "shard_rows")
    totals = rows.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in _MEASURES]).first()
    share = F.greatest(*[F.col(m) / max(1, totals[m]) for m in _MEASURES])
    large = (rows.groupBy("content").agg(*[F.sum(m).alias(m) for m in _MEASURES])
             .withColumn("share", share).filter(F.col("share") * bundles > 1)
             .select("content", F.when(F.col("share") * shards > 1, F.ceil(F.col("share") * shards * 4))
                     .otherwise(1).alias("pieces")))
    # At most 3 * bundles groups can have such a share.
    keyed = rows.join(F.broadcast(large), "content", "left").withColumn(
        "unit", F.when(F.col("pieces").isNull(), F.pmod("content", F.lit(bundles)))
        .otherwise(F.xxhash64("content", F.pmod(F.xxhash64("doc_id"), F.col("pieces")))))
    units = keyed.groupBy("unit").agg(*[F.sum(m).alias(m) for m in _MEASURES]).orderBy("unit").collect()
    placed = place(np.array([[u[m] for m in _MEASURES] for u in units], float).reshape(-1, 3), shards)
    plan = F.broadcast(spark.createDataFrame(
        [(u.unit, int(s)) for u, s in zip(units, placed)], "unit long, shard int"))
    keyed = keyed.join(plan, "unit").withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)))
    numbered = running_totals(
        keyed, partition_by=["shard"], levels=[(F.col("unit"), True), (F.shiftright("place", 14), True)],
        order=[F.col("unit"), F.col("place"), F.col("doc_id"), F.col("content")], position="slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard of sixteen, and a place in it, for every document."""
    shards = assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
