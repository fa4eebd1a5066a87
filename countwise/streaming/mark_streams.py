"""Progress marks of files whose lines still arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.operators.keyed_table import KeyedTable
from countwise.operators.ordered import chunk_of, running_totals
from countwise.operators.sinks import BatchResults
from countwise.plans.text_jobs import DISTINCT_LINES_SQL, TOKENS_SQL
from countwise.session import run_dir
from countwise.sources.tables import read_table_stream
from countwise.streaming.runner import drain
from countwise.streaming.word_streams import distinct_line_tokens

MARKS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()), T.StructField("idx", T.LongType()),
    T.StructField("words_before", T.LongType()), T.StructField("known_at", T.TimestampType())])
_LINES = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("n_words", T.LongType())])
# What is known of each file: its first lines without a gap, up to but not including ``next_line``.
_COUNTED = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("next_line", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("words", T.LongType()), T.StructField("latest", T.TimestampType())])
_ENDED = T.StructType([T.StructField("ended", T.BooleanType())])


class ProgressMarkReports:
    """Marks at lines before which a file has a multiple of ``every`` words, each reported once it is certain.

    A mark is certain when all lines of its file from number 0 on have arrived, and comes
    with the time at which the last of them landed. Lines that are ahead of a missing one
    wait. They are looked at again only when the missing line of their file comes, or when
    :meth:`finish` says that the input has ended and numbers still missing are gaps.
    ``state`` keeps everything, so a new object with the same folder goes on from there.
    """

    def __init__(self, spark: SparkSession, state: str, every: int = 100):
        self._kept = BatchResults(spark, state)
        self._checkpoint = f"{state.rstrip('/')}/checkpoint"
        self._every = every
        self._counted = KeyedTable(spark, f"{state.rstrip('/')}/counted", _COUNTED, ["file_id"])

    def run(self, lines: DataFrame) -> None:
        """Take in all lines available now, and report the marks that they make certain."""
        drain(distinct_line_tokens(lines, "loaded_at").writeStream.foreachBatch(self._take), self._checkpoint)

    def finish(self) -> None:
        """The input has ended: report the marks beyond gaps too. Does nothing the second time."""
        if self._kept.read("ended", _ENDED).isEmpty():
            batch_id = self._kept.next_version("waiting")
            self._report(self._ahead(self._kept.read("waiting", _LINES), batch_id), batch_id, gaps=True)
            self._kept.write("ended", 0, self._kept.spark.createDataFrame([(True,)], _ENDED).coalesce(1))

    def _ahead(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """``lines`` that were not counted before the batch, with what was known of their files."""
        counted = self._counted.read(batch_id)
        known = lines.join(counted, "file_id", "left").fillna(0, ["next_line", "lines", "words"])
        return known.filter(F.col("line_no") >= F.col("next_line"))

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        arrived = self._kept.write("arrived", batch_id, batch.select(_LINES.names))
        if not self._kept.read("ended", _ENDED).isEmpty():
            if arrived.isEmpty():
                return
            raise ValueError("lines came after the end of the input")
        new = self._ahead(arrived, batch_id)
        moving = new.filter(F.col("line_no") == F.col("next_line")).select("file_id")
        waiting = self._ahead(self._kept.read("waiting", _LINES, before=batch_id), batch_id)
        self._report(waiting.unionByName(new).join(moving, "file_id", "left_semi"), batch_id, gaps=False)
        counted = self._counted.read(batch_id + 1).select("file_id", "next_line")
        self._kept.write("waiting", batch_id, arrived.join(counted, "file_id", "left").filter(
            F.col("line_no") >= F.coalesce("next_line", F.lit(0))).select(_LINES.names))

    def _report(self, lines: DataFrame, batch_id: int, gaps: bool) -> None:
        """Count on from what is known of each file, up to its first gap unless ``gaps`` are final."""
        ordered = running_totals(lines, partition_by=["file_id"], levels=[(chunk_of("line_no"), True)],
                                 order=[F.col("line_no")], sums=["n_words"], maxes=["loaded_at"], position="place")
        certain = F.lit(gaps) | (F.col("line_no") - F.col("next_line") == F.col("place") - 1)
        counted = self._kept.write("placed", batch_id, ordered.filter(certain).select(
            "file_id", "line_no", (F.col("lines") + F.col("place") - 1).alias("idx"), "n_words",
            (F.col("words") + F.col("n_words_running") - F.col("n_words")).alias("words_before"),
            F.greatest("latest", "loaded_at_running").alias("known_at")))
        self._kept.write("marks", batch_id, counted.filter(F.col("words_before") % self._every == 0).select(MARKS.names))
        self._counted.upsert(counted.groupBy("file_id").agg(
            (F.max("line_no") + 1).alias("next_line"), (F.max("idx") + 1).alias("lines"),
            F.max(F.col("words_before") + F.col("n_words")).alias("words"), F.max("known_at").alias("latest")), batch_id)

    def marks(self) -> DataFrame:
        """All marks reported so far."""
        return self._kept.read("marks", MARKS)


def run_stream_progress_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Report the progress marks of all files, up to the end of the table."""
    reports = ProgressMarkReports(spark, run_dir(spark, "progress_marks"))
    reports.run(read_table_stream(spark, tables, "text_lines"))
    reports.finish()
    return reports.marks()


STREAM_PROGRESS_MARKS_SQL = f"""
WITH l AS (SELECT file_id, line_no, loaded_at, ({TOKENS_SQL.format(s='line')}) AS n_words FROM {DISTINCT_LINES_SQL}),
r AS (SELECT file_id, line_no, row_number() OVER w - 1 AS idx, sum(n_words) OVER w - n_words AS words_before,
             max(loaded_at) OVER w AS known_at
      FROM l WINDOW w AS (PARTITION BY file_id ORDER BY line_no))
SELECT file_id, line_no, idx::BIGINT AS idx, words_before::BIGINT AS words_before, known_at
FROM r WHERE words_before % 100 = 0
"""
