"""A stored table of per-file word totals, maintained by merging loads of lines.

Lines are merged in the order in which they landed, within each period
(``load_id``, by default the UTC day of ``loaded_at``). The table remembers from
when to when each merge went in each file and period, and a later merge skips lines of
the file that landed within such an interval: merging lines again is a no-op, and the
rest of a period that was merged in part, or for other files, is still counted. Copies of a line are identical,
``loaded_at`` included, so they fall in the same merge. Sums and maxima commute, so
the result does not depend on the order of the periods.

Layout below ``root``: ``totals/v=<n>`` and ``loads/v=<n>``. Version ``n`` is
committed once its ``loads`` part is written; readers use the newest version
committed in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions import text as tx
from countwise.operators.basic import one_per_key
from countwise.operators.sinks import committed_versions, version_path, write_table, write_version
from countwise.session import run_dir
from countwise.sources.tables import read_table

TOTALS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("n_lines", T.LongType()),
    T.StructField("n_words", T.LongType()), T.StructField("last_loaded_at", T.TimestampType())])
LOADS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("load_id", T.StringType()), T.StructField("first_loaded_at", T.TimestampType()),
    T.StructField("last_loaded_at", T.TimestampType())])


def utc_day(loaded_at: Column | str = "loaded_at") -> Column:
    """Days since 1970-01-01 in UTC, whatever the session time zone."""
    c = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("bigint")


def daily_load(loaded_at: Column | str = "loaded_at") -> Column:
    return utc_day(loaded_at).cast("string")


class FileTotalsTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version(self) -> int | None:
        loads = set(committed_versions(self.spark, f"{self.root}/loads"))
        both = loads & set(committed_versions(self.spark, f"{self.root}/totals"))
        return max(both) if both else None

    def totals(self) -> DataFrame:
        v = self._version()
        if v is None:
            return self.spark.createDataFrame([], TOTALS)
        return self.spark.read.schema(TOTALS).parquet(version_path(f"{self.root}/totals", v))

    def merged_loads(self) -> DataFrame:
        v = self._version()
        if v is None:
            return self.spark.createDataFrame([], LOADS)
        return self.spark.read.schema(LOADS).parquet(version_path(f"{self.root}/loads", v))

    def merge(self, lines: DataFrame, load_id: Column | None = None) -> bool:
        """Merge the ``lines`` that no earlier merge covers; returns False when there was nothing new.

        Of each file and period, ``lines`` must hold all that landed between the first and the last it has.
        """
        tagged = lines.withColumn("load_id", load_id if load_id is not None else daily_load())
        covered = self.merged_loads().toDF("_file", "_load", "_from", "_to")
        fresh = tagged.join(covered, (F.col("file_id") == F.col("_file")) & (F.col("load_id") == F.col("_load"))
                            & F.col("loaded_at").between(F.col("_from"), F.col("_to")), "left_anti")
        per_line = one_per_key(fresh, ["file_id", "line_no"], "loaded_at",
                               tx.tokens("line").alias("n_words"), "load_id")
        v = (self._version() or 0) + 1
        # The text is read once; both tables come from these sums.
        sums = write_table(per_line.groupBy("file_id", "load_id").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("n_words").alias("n_words"),
            F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")),
            version_path(f"{self.root}/merges", v))
        if sums.isEmpty():
            return False
        new_loads = sums.select("file_id", "load_id", "first_loaded_at", "last_loaded_at")
        per_file = sums.select("file_id", "n_lines", "n_words", "last_loaded_at")
        previous = self.totals()
        merged = (previous.unionByName(per_file)
                  .groupBy("file_id").agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                                          F.sum("n_words").cast("bigint").alias("n_words"),
                                          F.max("last_loaded_at").alias("last_loaded_at")))
        write_version(merged, f"{self.root}/totals", v)
        write_version(self.merged_loads().unionByName(new_loads), f"{self.root}/loads", v)
        return True


def run_word_totals_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the even days' loads, then every load (the even days again, as a replay), and return the totals."""
    lines = read_table(spark, tables, "text_lines")
    table = FileTotalsTable(spark, run_dir(spark, "word_totals_merge"))
    table.merge(lines.filter(utc_day() % 2 == 0))
    table.merge(lines)
    return table.totals()


WORD_TOTALS_MERGE_SQL = """
WITH l AS (SELECT DISTINCT file_id, line_no, line, loaded_at FROM text_lines)
SELECT file_id, count(*)::BIGINT AS n_lines,
  sum(CASE WHEN line = '' THEN 1 WHEN rtrim(line, ' ') = '' THEN 0
      ELSE strlen(rtrim(line, ' ')) - strlen(replace(rtrim(line, ' '), ' ', '')) + 1 END)::BIGINT AS n_words,
  max(loaded_at) AS last_loaded_at
FROM l GROUP BY file_id
"""
