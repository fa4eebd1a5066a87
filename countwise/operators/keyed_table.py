"""A keyed table that takes many small batches of changes.

A batch writes only the rows it changes, so what it writes grows with the batch and not
with the table. Readers take the newest change of every key. Once the changes since the
last full copy outweigh it, the next batch writes a new full copy, so that reads stay
cheap and each row is copied a bounded number of times on average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from countwise.operators.sinks import committed_versions, stored_bytes, version_path, write_version

PRESENT, BATCH = "_present", "_batch"


class KeyedTable:
    """Versions of a table below ``root``, one for each batch of changes.

    ``changes/v=<n>`` has the rows that batch ``n`` changed and ``full/v=<n>`` the whole
    table as of batch ``n - 1``. Both are committed when Spark has written them whole, and
    a batch that is applied again writes the same rows in the same place.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._marked = StructType([*schema.fields, StructField(PRESENT, BooleanType()),
                                   StructField(BATCH, LongType())])

    def begin(self, rows: DataFrame) -> None:
        """Write what the table holds before its first batch, unless an earlier run did."""
        if not committed_versions(self.spark, f"{self.root}/full"):
            write_version(rows.select(self.schema.names), f"{self.root}/full", 0)

    def upsert(self, changed: DataFrame, batch_id: int, present: str | None = None) -> None:
        """Replace the rows that share a key with ``changed``, and delete those where ``present`` is false.

        ``changed`` has one row for each key that the batch changes. Batches come in order;
        only the last one may come again.
        """
        kept = F.coalesce(F.col(present), F.lit(False)) if present else F.lit(True)
        if self._outgrown(batch_id):
            write_version(self.read(batch_id), f"{self.root}/full", batch_id)
        write_version(changed.select(*self.schema.names, kept.alias(PRESENT), F.lit(batch_id).cast("long").alias(BATCH)),
                      f"{self.root}/changes", batch_id)

    def _since(self, before: int | None) -> tuple[int | None, list[int]]:
        """The last full copy that ``before`` allows, and the batches to apply to it."""
        full = [v for v in committed_versions(self.spark, f"{self.root}/full") if before is None or v <= before]
        changes = [v for v in committed_versions(self.spark, f"{self.root}/changes") if before is None or v < before]
        last = full[-1] if full else None
        return last, [v for v in changes if last is None or v >= last]

    def _outgrown(self, batch_id: int) -> bool:
        full, changes = self._since(batch_id)
        held = 0 if full is None else stored_bytes(self.spark, version_path(f"{self.root}/full", full))
        grown = sum(stored_bytes(self.spark, version_path(f"{self.root}/changes", v)) for v in changes)
        return len(changes) > 1 and grown > held

    def read(self, before: int | None = None) -> DataFrame:
        """The newest version, or the one that batch ``before`` started from."""
        full, changes = self._since(before)
        nothing = self.spark.createDataFrame([], self.schema)
        base = nothing if full is None else self.spark.read.schema(self.schema).parquet(
            version_path(f"{self.root}/full", full))
        if not changes:
            return base
        changed = self.spark.read.schema(self._marked).parquet(
            *[version_path(f"{self.root}/changes", v) for v in changes])
        rows = base.select("*", F.lit(True).alias(PRESENT), F.lit(-1).cast("long").alias(BATCH)).unionByName(changed)
        values = [c for c in self.schema.names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(PRESENT, *values), BATCH).alias("_newest"))
        return newest.filter(F.col("_newest")[PRESENT]).select(
            *[F.col(c) if c in self.keys else F.col("_newest")[c].alias(c) for c in self.schema.names])
