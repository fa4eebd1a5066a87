"""Small building blocks shared by the jobs: de-duplication and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str], *cols: Column | str) -> DataFrame:
    """One row per ``keys`` from a table whose rows equal in ``keys`` are copies.

    Only ``keys`` and ``cols`` are projected before the shuffle, so repeated
    deliveries are dropped on a narrow row (partial aggregation removes copies
    within a task first). The copies are identical, so ``distinct`` over the
    projection keeps exactly one row per key.
    """
    projected = [F.col(k) for k in keys] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(*projected).distinct()


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so no task holds more than ``k`` candidates
    from another; the rank window then runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    ``row_number() <= n`` lets Spark insert a partial window group limit before the
    shuffle, so a hot group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
