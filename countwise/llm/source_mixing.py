"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents then stand in a row, from
short to long, each as wide as the copies expected of it; one random offset shifts the
row, and a document is taken once for every whole number that it spans. So each
document is taken either the rounded-down or the rounded-up number of times, and short
and long documents get their share.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.storage import stored
from countwise.llm.words import text_words
from countwise.operators.ordered import running_totals

# Expected copies are summed as whole numbers of this unit, so sums don't depend on their order.
_UNIT = 10 ** 9


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, no share above ``most`` times its size.

    What a full share can't take goes to the others by their weights, until none is
    above its limit. If all are full, the shares come to less than ``total``.
    """
    shares = [0.0] * len(sizes)
    open_, rest = [i for i, w in enumerate(weights) if w > 0], total
    while open_:
        by_weight = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if by_weight * weights[i] > most * sizes[i]]
        for i in full or open_:
            shares[i] = most * sizes[i] if full else by_weight * weights[i]
        rest -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return shares


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most_copies: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size`` and more) with ``source_size``, ``target`` and ``copies``.

    Sources are ordered by code point, null last, and take ``weights`` in turn, over
    again if there are more of them. Together they get ``share`` times the size of
    everything. Rows equal in id, source and size are taken equally often. The same
    input and ``seed`` give the same mix. There is one target for each source on the
    driver, no document. Columns of ``docs`` named like an added one are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "copies")
    units = stored(docs.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows")), "mix_units")
    sums = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("n")).collect()
    sums = sorted(sums, key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in sums]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sums))],
                        share * sum(sizes), most_copies)
    offsets = random.Random(seed)
    rows = [(r.source, i, r.n, t, math.floor(_UNIT * t / r.n) if r.n else 0, offsets.randrange(_UNIT))
            for i, (r, t) in enumerate(zip(sums, targets))]
    plan = F.broadcast(spark.createDataFrame(
        rows, "plan_source string, source_no int, source_size long, target double, expected long, offset long"))
    placed = (units.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
              .withColumn("place", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20))))
    placed = running_totals(
        placed, partition_by=["source_no"], levels=[(F.col("size"), True), (F.shiftright("place", 12), True)],
        order=[F.col("size"), F.col("place"), F.col("doc_id")], sums=["expected"])
    end = F.col("expected_running") + F.col("offset")
    copies = F.floor(end / _UNIT) - F.floor((end - F.col("expected")) / _UNIT)
    taken = placed.select("source", "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))
    same = [docs[c].eqNullSafe(taken[c]) for c in ("doc_id", "source", "size")]
    return docs.join(taken, same).select(docs["*"], *[taken[c] for c in ("source_size", "target", "copies")])


def repeated(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, none for 0."""
    return mixed.filter("copies > 0").select(F.inline(F.array_repeat(F.struct("*"), F.col("copies"))))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = docs.select("doc_id", "source", F.size(text_words(F.col("text"))).cast("long").alias("size"))
    return mix_sources(stored(sized, "document_sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
