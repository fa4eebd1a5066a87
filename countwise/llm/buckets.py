"""Comparing the rows that share a bucket, however many they are.

Rows arrive sorted by bucket, and each bucket is compared within one task. A bucket
of more than ``BLOCK`` rows is cut into blocks instead, and every pair of blocks is
compared in a task of its own, so no task holds or compares more than two blocks.
Only what the comparison returns leaves the task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from countwise.llm.storage import stored

BLOCK = 4096

# Takes whole buckets, sorted, and the position at which each starts. Rows of ``side`` 0 and 1
# are compared with each other; where a bucket has one side only, all its rows are.
Compare = Callable[[pa.Table, np.ndarray], pa.Table]


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Positions at which a run of equal values begins."""
    if not len(keys):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str,
                 most: int | None = None) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal keys is cut in two.

    With ``most``, a run of more rows is handed on in pieces, the first of them longer than ``most``.
    """
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        last = int(group_starts(table[key].to_numpy())[-1])
        if most is not None and table.num_rows - last > most:
            last = table.num_rows
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def _fitted(table: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """``table`` with the columns of ``schema``, null where it has none."""
    have = set(table.column_names)
    columns = [table[f.name].cast(f.type) if f.name in have else pa.nulls(table.num_rows, f.type)
               for f in schema]
    return pa.Table.from_arrays(columns, schema=schema).combine_chunks().to_batches()


def compare_in_buckets(rows: DataFrame, compare: Compare, result: pa.Schema,
                       block_rows: int = BLOCK) -> DataFrame:
    """What ``compare`` returns over all pairs of rows with the same ``bucket`` (a long, never null).

    Every two rows of a bucket meet in exactly one call. The columns of ``rows`` and
    ``result`` must have different names.
    """
    names = rows.columns
    both = pa.schema([*result, *to_arrow_schema(rows.schema), pa.field("block", pa.int32())])

    def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = None, 0
        for table in whole_groups(batches, "bucket", block_rows):
            keys = table["bucket"].to_numpy()
            starts = group_starts(keys)
            sizes = np.diff(np.append(starts, len(keys)))
            # The rest of a bucket that was cut in an earlier piece is part of it, however short.
            large = (sizes > block_rows) | (keys[starts] == cut)
            for at, size in zip(starts[large], sizes[large]):
                if keys[at] != cut:
                    cut, seen = keys[at], 0
                blocks = (np.arange(seen, seen + size) // block_rows).astype(np.int32)
                seen += size
                yield from _fitted(table.slice(at, size).append_column("block", pa.array(blocks)), both)
            paired = np.repeat(~large & (sizes > 1), sizes)
            if paired.any():
                table = table.filter(pa.array(paired))
                table = table.append_column("side", pa.array(np.zeros(table.num_rows, np.int8)))
                yield from _fitted(compare(table, group_starts(table["bucket"].to_numpy())), both)

    def block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            yield from _fitted(compare(table, group_starts(table["cell"].to_numpy())), result)

    dealt = rows.repartition("bucket").sortWithinPartitions("bucket")
    first = stored(dealt.mapInArrow(whole_buckets, from_arrow_schema(both)), "buckets")
    found = first.filter("block is null").select(result.names)
    cut = first.filter("block is not null").select(*names, "block")
    if cut.isEmpty():
        return found
    blocks = cut.groupBy("bucket").agg(F.max("block").alias("last_block"))
    cells = (cut.join(blocks, "bucket")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last_block"))))
             .withColumn("cell", F.xxhash64("bucket", F.least("block", "other"),
                                            F.greatest("block", "other")))
             .withColumn("side", (F.col("block") > F.col("other")).cast("tinyint"))
             .select(*names, "cell", "side")
             .repartition("cell").sortWithinPartitions("cell"))
    return found.union(cells.mapInArrow(block_pairs, StructType(from_arrow_schema(result).fields)))
