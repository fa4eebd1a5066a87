"""Counts that follow the loading of text: load sessions reported once, and counting in sittings.

Both jobs read lines in the order in which they landed (``loaded_at``), in any split
into batches. Each batch is first reduced to a few numbers per line and stored, so the
text is read once and every later step can be repeated after a failure.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.operators.keyed_table import KeyedTable
from countwise.operators.sessions import sessions_of
from countwise.operators.sinks import BatchResults
from countwise.plans.text_jobs import DISTINCT_LINES_SQL, TOKENS_SQL, load_buckets
from countwise.session import run_dir
from countwise.sources.tables import read_table, read_table_stream
from countwise.streaming.runner import drain
from countwise.streaming.word_streams import LOAD_BUCKETS, distinct_line_tokens

SESSIONS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("n_words", T.LongType()),
    T.StructField("cumulative_words", T.LongType())])
_ARRIVED = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("n_words", T.LongType())])
_CLOSED = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("closed_until", T.TimestampType()),
    T.StructField("words", T.LongType())])
# How far the input has come, in microseconds since 1970, and whether that was all.
_REACHED = T.StructType([T.StructField("reached", T.LongType()), T.StructField("ended", T.BooleanType())])
_START = 0


class LoadSessionReports:
    """Load sessions of files, each reported once and never revised.

    A session ends when a file has had no new line for ``gap_minutes``. It is reported as
    soon as the stream has reached a ``loaded_at`` later than that by ``lateness_minutes``,
    or when :meth:`finish` says that the input has ended. Lines that come from before the
    end of what was reported of their file are set aside (:meth:`late_lines`), not counted.

    Only stretches of sessions that are still open pass from batch to batch, with one row
    for each file that had a report. ``state`` keeps all this, so a new object with the same
    folder goes on where the last committed batch ended.
    """

    def __init__(self, spark: SparkSession, state: str, gap_minutes: int = 30, lateness_minutes: int = 60):
        self._kept = BatchResults(spark, state)
        self._checkpoint = f"{state.rstrip('/')}/checkpoint"
        self._gap = gap_minutes
        self._lateness = lateness_minutes * 60_000_000
        self._closed = KeyedTable(spark, f"{state.rstrip('/')}/closed", _CLOSED, ["file_id"])

    def run(self, lines: DataFrame) -> None:
        """Take in all lines available now, and report the sessions that they close."""
        drain(distinct_line_tokens(lines, "loaded_at").writeStream.foreachBatch(self._take), self._checkpoint)

    def finish(self) -> None:
        """The input has ended: report every open session. Does nothing the second time."""
        batch_id = self._kept.next_version("reached") - 1
        reached, ended = self._reached(batch_id)
        if not ended:
            self._report(self._kept.read("open", LOAD_BUCKETS, batch_id), batch_id, reached, True)

    def _reached(self, version: int) -> tuple[int, bool]:
        row = self._kept.read("reached", _REACHED, version).first()
        return tuple(row) if row else (_START, False)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        before = self._reached(batch_id)[0]
        arrived = self._kept.write("arrived", batch_id, batch)
        latest = arrived.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        if self._reached(self._kept.next_version("reached") - 1)[1]:
            if latest is not None:
                raise ValueError("lines came after the end of the input")
            return
        placed = arrived.join(self._closed.read(batch_id), "file_id", "left")
        late = F.coalesce(F.col("loaded_at") <= F.col("closed_until"), F.lit(False))
        self._kept.write("late", batch_id, placed.filter(late).select(_ARRIVED.names))
        new = load_buckets(placed.filter(~late), self._gap).select(LOAD_BUCKETS.names)
        buckets = (self._kept.read("open", LOAD_BUCKETS, batch_id).unionByName(new).groupBy("file_id", "bucket")
                   .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("total").alias("total")))
        self._report(buckets, batch_id, max(before, latest or before), False)

    def _report(self, buckets: DataFrame, batch_id: int, reached: int, ended: bool) -> None:
        """Report the sessions that are over by now, all of them at the end; keep the rest open."""
        stretches = self._kept.write("stretches", batch_id, buckets.select(LOAD_BUCKETS.names))
        over = F.lit(ended) | (F.unix_micros("session_end") < reached - self._lateness)
        found = self._kept.write("found", batch_id, sessions_of(stretches, "file_id", self._gap * 60)
                                 .withColumn("over", over))
        closed = found.filter("over").join(self._closed.read(batch_id), "file_id", "left")
        reported = self._kept.write("sessions", batch_id, closed.select(
            "file_id", "session_start", "session_end", F.col("total").alias("n_words"),
            (F.coalesce("words", F.lit(0)) + F.col("cumulative")).alias("cumulative_words")))
        self._closed.upsert(reported.groupBy("file_id").agg(
            F.max("session_end").alias("closed_until"), F.max("cumulative_words").alias("words")), batch_id)
        going_on = found.filter("not over").groupBy("file_id").agg(F.min("session_start").alias("going_on_from"))
        self._kept.write("open", batch_id + 1, stretches.join(going_on, "file_id").filter(
            F.col("first") >= F.col("going_on_from")).select(LOAD_BUCKETS.names))
        self._kept.write("reached", batch_id + 1, self._kept.spark.createDataFrame([(reached, ended)], _REACHED).coalesce(1))

    def sessions(self) -> DataFrame:
        """All sessions reported so far."""
        return self._kept.read("sessions", SESSIONS)

    def late_lines(self) -> DataFrame:
        """``file_id, line_no, loaded_at, n_words`` of the lines that were set aside."""
        return self._kept.read("late", _ARRIVED)


def run_stream_load_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Report the load sessions of all files, up to the end of the table."""
    reports = LoadSessionReports(spark, run_dir(spark, "load_sessions"))
    reports.run(read_table_stream(spark, tables, "text_lines"))
    reports.finish()
    return reports.sessions()


_LANDED = T.StructType([
    T.StructField("loaded_at", T.TimestampType()), T.StructField("n_lines", T.LongType()),
    T.StructField("n_words", T.LongType()), T.StructField("batch_id", T.LongType())])
_STOPS = T.StructType([
    T.StructField("until", T.LongType()), T.StructField("batches", T.LongType()), T.StructField("new_lines", T.LongType()),
    T.StructField("lines_done", T.LongType()), T.StructField("total_words", T.LongType())])


class CountSittings:
    """A word count that is stopped at chosen points of the loading time and resumed later.

    What has landed waits as lines and words for each ``loaded_at``; a stop can so fall
    inside a batch. A sitting counts what landed since the last stop, and lines that came
    in only now although they landed before it. Each stop is kept with the totals then.
    """

    def __init__(self, spark: SparkSession, state: str):
        self._kept = BatchResults(spark, state)
        self._checkpoint = f"{state.rstrip('/')}/checkpoint"

    def sit(self, lines: DataFrame, until: int) -> None:
        """Count all lines that landed before ``until`` (microseconds since 1970), then stop."""
        stops = self._kept.next_version("stops")
        last = self._kept.read("stops", _STOPS, stops - 1).first() or (_START, 0, 0, 0, 0)
        if until < last[0]:
            raise ValueError("the count was already stopped later than that")
        drain(distinct_line_tokens(lines, "loaded_at").writeStream.foreachBatch(self._take), self._checkpoint)
        landed = F.unix_micros("loaded_at")
        new = self._kept.read("landed", _LANDED).filter(
            (landed < until) & ((landed >= last[0]) | (F.col("batch_id") >= last[1])))
        n, words = new.agg(F.coalesce(F.sum("n_lines"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        self._kept.write("stops", stops, self._kept.spark.createDataFrame(
            [(until, self._kept.next_version("landed"), n, last[3] + n, last[4] + words)], _STOPS).coalesce(1))

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self._kept.write("landed", batch_id, batch.groupBy("loaded_at").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("n_words").alias("n_words"),
            F.lit(batch_id).cast("long").alias("batch_id")))

    def by_day(self) -> DataFrame:
        """The totals at the last stop of each UTC day with lines: ``day, lines_done, total_words``."""
        day = F.date_add(F.lit(date(1970, 1, 1)), F.floor((F.col("until") - 1) / _DAY).cast("int"))
        return (self._kept.read("stops", _STOPS).groupBy(day.alias("day"))
                .agg(F.sum("new_lines").alias("new_lines"), F.max("lines_done").alias("lines_done"),
                     F.max("total_words").alias("total_words"))
                .filter("new_lines > 0").drop("new_lines"))


_DAY = 86_400_000_000


def run_word_count_sittings(spark: SparkSession, tables: str) -> DataFrame:
    """Count the whole corpus in one sitting a day."""
    first, last = read_table(spark, tables, "text_lines").agg(
        F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    count = CountSittings(spark, run_dir(spark, "word_count_sittings"))
    for day in range(first // _DAY, last // _DAY + 1) if first is not None else ():
        count.sit(read_table_stream(spark, tables, "text_lines"), (day + 1) * _DAY)
    return count.by_day()


WORD_COUNT_SITTINGS_SQL = f"""
WITH l AS (SELECT loaded_at::DATE AS day, count(*) AS n, sum({TOKENS_SQL.format(s='line')}) AS words
           FROM {DISTINCT_LINES_SQL} GROUP BY day)
SELECT day, (sum(n) OVER (ORDER BY day))::BIGINT AS lines_done, (sum(words) OVER (ORDER BY day))::BIGINT AS total_words
FROM l
"""
