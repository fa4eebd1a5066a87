"""A table stored in the order of one column, for lookups that read only the files that matter.

Rows are dealt into ranges of the column and sorted, so each file holds a stretch of its
values. A small list of the files with their first and last value is kept beside them. A
lookup goes through that list first and opens only files whose stretch covers a value asked
for; inside these, Parquet's own statistics skip the row groups that can't hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SortedTable:
    """A table below ``root`` with one row or more for each value of ``key``.

    A value with very many rows spreads over several files, in the order of ``then``. Rows
    whose ``key`` is null are stored and read, but no lookup finds them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, then: Sequence[str] = ()):
        self.spark = spark
        self.schema = schema
        self.key = key
        self._order = [key, *then]
        self._rows, self._files = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/files"

    def write(self, rows: DataFrame, rows_per_file: int = 2_000_000) -> None:
        """Store ``rows`` in place of what an earlier run of the same job left."""
        (rows.select(self.schema.names).repartitionByRange(*self._order).sortWithinPartitions(*self._order)
         .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(self._rows))
        self._ends().write.mode("overwrite").parquet(self._files)

    def _ends(self) -> DataFrame:
        """``(file, first, last)``: the least and greatest value in each file that has any.

        Files are sorted, so these stand in its first and last row with a value. Only the
        places of rows are aggregated: to aggregate the values, Spark would sort all rows again.
        """
        rows = self.read().filter(F.col(self.key).isNotNull()).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"), self.key)
        places = rows.groupBy("file").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        ends = rows.join(F.broadcast(places), "file").filter(F.col("at").isin(F.col("first_at"), F.col("last_at")))
        return ends.groupBy("file").agg(F.min(self.key).alias("first"), F.max(self.key).alias("last"))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._rows)

    def find(self, values: Iterable) -> DataFrame:
        """The rows of the ``values`` given, which are few: the caller holds them in memory."""
        wanted = sorted(set(values))
        covered = F.lit(False)
        for value in wanted:
            covered |= F.lit(value).between(F.col("first"), F.col("last"))
        files = [row.file for row in self.spark.read.parquet(self._files).filter(covered).select("file").collect()]
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*files).filter(F.col(self.key).isin(wanted))
