"""Order-dependent operators that stay parallel on skewed keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one
task, and a window with no partition puts the whole table into one task. Both
break when one file, stream or nickname holds a large share of the rows. The
operators here cut the order into chunks, aggregate each chunk (a small table
with partial aggregation before the shuffle), combine the chunk results with
windows over that small table, and finish with a window inside each chunk.
A chunk holds at most ``chunk_size`` consecutive values of the ordering column,
so no task sees more than one chunk's rows regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.session import shared_dir

DEFAULT_CHUNK = 1 << 16


def _reused(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (below ``spark.checkpoint.dir``) because it feeds both the chunk table and the rows.

    Without it the upstream scan and de-duplication shuffle would run twice; the
    checkpoint is written once, survives executor loss and cuts the lineage.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def chunk_of(col: Column | str, size: int = DEFAULT_CHUNK) -> Column:
    """Chunk number of an integral ordering column: ``floor(col / size)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(size)).cast("bigint")


def _sorted(name: str, ascending: bool) -> Column:
    return F.col(name).asc() if ascending else F.col(name).desc()


def _window(partition: Sequence[str], *order: Column):
    if partition:
        return Window.partitionBy(*partition).orderBy(*order)
    # Only used on chunk tables, whose size is the number of chunks, never on rows.
    return Window.orderBy(*order)


def running_totals(df: DataFrame, *, levels: Sequence[tuple[Column, bool]],
                   order: Sequence[Column], partition_by: Sequence[str] = (),
                   sums: Sequence[str] = (), maxes: Sequence[str] = (),
                   exclusive: bool = False, position: str | None = None,
                   count: str | None = None, suffix: str = "_running") -> DataFrame:
    """Running count, sums and maxima in ``order`` within ``partition_by``.

    ``levels`` cut the order into nested chunks, coarse to fine, as
    ``(expression, ascending)`` pairs. Each expression must be non-decreasing
    (non-increasing when descending) along ``order`` within a partition, and the
    finest level must bound the rows per chunk; for an order by ``(file_id,
    line_no)`` the levels are ``file_id`` and ``chunk_of(line_no)``. ``order``
    must be unique within a partition.

    Adds ``<col><suffix>`` for each sum and max column, covering rows at or
    before the current one (strictly before with ``exclusive``), and, if names are
    given, the 1-based ``position`` and the ``count`` of all rows of the partition.
    """
    part = list(partition_by)
    names = [f"_lv{i}" for i in range(len(levels))]
    keyed = _reused(df.select("*", *[expr.alias(n) for n, (expr, _) in zip(names, levels)]))
    ckeys = part + names

    chunk_aggs = [F.count(F.lit(1)).alias("_n")]
    chunk_aggs += [F.sum(c).alias(f"_s{j}") for j, c in enumerate(sums)]
    chunk_aggs += [F.max(c).alias(f"_m{j}") for j, c in enumerate(maxes)]
    chunks = keyed.groupBy(*ckeys).agg(*chunk_aggs)

    # Offsets of each chunk: for every level, the totals of the earlier siblings
    # that share the coarser levels. Windows run over chunk tables only.
    offsets = None
    for i, (name, (_, asc)) in reversed(list(enumerate(zip(names, levels)))):
        keys = part + names[: i + 1]
        if i == len(levels) - 1:
            level = chunks
        else:
            level = chunks.groupBy(*keys).agg(
                F.sum("_n").alias("_n"),
                *[F.sum(f"_s{j}").alias(f"_s{j}") for j in range(len(sums))],
                *[F.max(f"_m{j}").alias(f"_m{j}") for j in range(len(maxes))])
        w = _window(part + names[:i], _sorted(name, asc)).rowsBetween(
            Window.unboundedPreceding, -1)
        level = level.select(
            *keys,
            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(f"_o{i}_n"),
            *[F.coalesce(F.sum(f"_s{j}").over(w), F.lit(0)).alias(f"_o{i}_s{j}")
              for j in range(len(sums))],
            *[F.max(f"_m{j}").over(w).alias(f"_o{i}_m{j}") for j in range(len(maxes))],
            *([F.sum("_n").over(Window.partitionBy(*part)).alias("_count")] if count and i == 0 else []))
        offsets = level if offsets is None else offsets.join(level, keys)

    n_levels = len(levels)
    offsets = offsets.select(
        *ckeys,
        sum((F.col(f"_o{i}_n") for i in range(n_levels)), F.lit(0)).alias("_on"),
        *[sum((F.col(f"_o{i}_s{j}") for i in range(n_levels)), F.lit(0)).alias(f"_os{j}")
          for j in range(len(sums))],
        *[(F.greatest(*[F.col(f"_o{i}_m{j}") for i in range(n_levels)])
           if n_levels > 1 else F.col(f"_o0_m{j}")).alias(f"_om{j}")
          for j in range(len(maxes))],
        *(["_count"] if count else []))

    within = Window.partitionBy(*ckeys).orderBy(*order)
    frame = within.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    out = keyed.join(offsets, ckeys)
    cols = [F.col(c) for c in df.columns]
    if position:
        cols.append((F.col("_on") + F.row_number().over(within)).alias(position))
    if count:
        cols.append(F.col("_count").alias(count))
    for j, c in enumerate(sums):
        cols.append((F.col(f"_os{j}") + F.coalesce(F.sum(c).over(frame), F.lit(0)))
                    .alias(f"{c}{suffix}"))
    for j, c in enumerate(maxes):
        cols.append(F.greatest(F.col(f"_om{j}"), F.max(c).over(frame)).alias(f"{c}{suffix}"))
    return out.select(*cols)


def carry_forward(df: DataFrame, *, partition_by: Sequence[str], chunk: Column,
                  order: str, value: str, out: str) -> DataFrame:
    """Latest non-null ``value`` at or before each row in ``order`` within ``partition_by``.

    This is an as-of lookup of state: rows holding a value are changes, rows with
    a null value are questions answered by the latest earlier change. ``chunk``
    must be a non-decreasing function of ``order`` (``chunk_of(order)``).
    """
    part = list(partition_by)
    keyed = _reused(df.withColumn("_ck", chunk))
    ckeys = part + ["_ck"]
    last_in_chunk = keyed.groupBy(*ckeys).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_last"))
    w = Window.partitionBy(*part).orderBy("_ck").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_chunk.select(*ckeys, F.last("_last", ignorenulls=True).over(w).alias("_carry"))
    within = (Window.partitionBy(*ckeys).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (keyed.join(carried, ckeys)
            .select(*[F.col(c) for c in df.columns],
                    F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("_carry"))
                    .alias(out)))


def whole_table_totals(df: DataFrame, *, order: Sequence[Column], partition_by: Sequence[str] = (),
                       sums: Sequence[str] = (), maxes: Sequence[str] = (), exclusive: bool = False,
                       position: str | None = None, suffix: str = "_running") -> DataFrame:
    """Running count, sums and maxima over the whole table, or each of a few keys, in ``order``, which must be unique.

    Rows are dealt into ranges of the full order by their number, so neither a common
    value of a leading column nor a wide gap between ordering values matters. Only one row
    per range and key is combined in one place. Adds ``<col><suffix>`` for each sum and
    maximum, covering rows at or before the current one (strictly before with
    ``exclusive``), and the 1-based ``position`` if a name is given.
    """
    part = list(partition_by)
    ranged = _reused(df.repartitionByRange(*part, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counted = {"_n": F.count(F.lit(1)), **{f"_s{j}": F.sum(c) for j, c in enumerate(sums)},
               **{f"_m{j}": F.max(c) for j, c in enumerate(maxes)}}
    offsets = ranged.groupBy(*part, "_range").agg(*[total.alias(n) for n, total in counted.items()]).select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(part)], F.col("_range").alias("_in"),
        *[(F.max(n).over(earlier) if n.startswith("_m") else F.coalesce(F.sum(n).over(earlier), F.lit(0))).alias(n)
          for n in counted])
    within = Window.partitionBy("_range", *part).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    added = [(F.col("_n") + F.row_number().over(within)).alias(position)] if position else []
    added += [(F.col(f"_s{j}") + F.coalesce(F.sum(c).over(so_far), F.lit(0))).alias(f"{c}{suffix}")
              for j, c in enumerate(sums)]
    added += [F.greatest(f"_m{j}", F.max(c).over(so_far)).alias(f"{c}{suffix}") for j, c in enumerate(maxes)]
    same = F.col("_range") == F.col("_in")
    for i, c in enumerate(part):
        same &= F.col(c).eqNullSafe(F.col(f"_k{i}"))
    return ranged.join(offsets, same).select(*df.columns, *added)
