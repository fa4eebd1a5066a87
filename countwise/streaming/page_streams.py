"""Paging that stays quiet during a burst: one page, then a pause for that application."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.hashing import md5_slot
from countwise.operators.keyed_table import KeyedTable
from countwise.operators.ordered import whole_table_totals
from countwise.operators.sinks import BatchResults
from countwise.session import run_dir
from countwise.sources.tables import read_table, read_table_stream
from countwise.streaming.flow_streams import AckedConsumer
from countwise.streaming.runner import drain

PAGES = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("application", T.StringType()),
    T.StructField("paged_at", T.TimestampType()), T.StructField("n_held", T.LongType()),
    T.StructField("engineer", T.StringType()), T.StructField("email", T.StringType())])
_REACHED = T.StructType([T.StructField("reached", T.LongType())])
# When an application was last paged (microseconds since 1970), and the alerts held since.
_PAGED = T.StructType([T.StructField("application", T.StringType()), T.StructField("at", T.LongType()),
                       T.StructField("n", T.LongType())])
_STEP = pa.schema([("application", pa.string()), ("event_id", pa.int64()), ("at", pa.int64()), ("n", pa.int64())])


def _choose_pages(batches: Iterator[pa.RecordBatch], pause: int) -> Iterator[pa.RecordBatch]:
    """Pick the pages of each application from its alert times, which come in order.

    Rows are ``application, event_id, at, n``: a time, its first alert and how many alerts
    have that time. A first row without ``event_id`` says when the application was last
    paged, and one such row comes out at the end. Only that is remembered between rows.
    """
    now, last, held = None, None, 0
    for batch in batches:
        out, start = [], 0
        ids, at, n = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("event_id", "at", "n"))
        alert = batch.column("event_id").is_valid().to_numpy(zero_copy_only=False)
        for name, run in groupby(batch.column("application").to_pylist()):
            end = start + sum(1 for _ in run)
            if (name,) != now:
                if now:
                    out.append((*now, None, last, held))
                now, last, held = (name,), None, 0
            if not alert[start]:
                last, held, start = int(at[start]), int(n[start]), start + 1
            while start < end:
                due = start if last is None else start + int(np.searchsorted(at[start:end], last + pause))
                held += int(n[start:due].sum())
                if due < end:
                    out.append((name, int(ids[due]), int(at[due]), held))
                    last, held = int(at[due]), int(n[due]) - 1
                start = due + 1
            start = end
        yield pa.RecordBatch.from_pylist([dict(zip(_STEP.names, row)) for row in out], schema=_STEP)
    if now:
        yield pa.RecordBatch.from_pylist([dict(zip(_STEP.names, (*now, None, last, held)))], schema=_STEP)


class ThrottledPager:
    """Pages an engineer at an application's first alert and holds its next ones for ``pause_minutes``.

    Alerts come in ``event_id`` order, repeated deliveries aside. An alert's time is the latest
    date of all alerts so far, so time never runs backwards when an alert is late. Pages go to
    an :class:`AckedConsumer`. What is remembered of each application is stored before its pages
    are delivered, under the number of the batch: a batch that failed starts from the same
    point again, and one that was acknowledged is not delivered twice.

    Alerts of one application and time are counted together in parallel first. Only one row for
    each such time passes through the step that needs the order, in a stream that holds one
    Arrow batch at a time.
    """

    def __init__(self, spark: SparkSession, state: str, on_call: DataFrame, pause_minutes: int = 30):
        self.consumer = AckedConsumer(spark, f"{state.rstrip('/')}/consumer", PAGES)
        self._kept = BatchResults(spark, state)
        self._checkpoint = f"{state.rstrip('/')}/checkpoint"
        self._paged = KeyedTable(spark, f"{state.rstrip('/')}/paged", _PAGED, ["application"])
        self._on_call = on_call
        self._slots = on_call.count()
        self._pause = pause_minutes * 60_000_000

    def run(self, events: DataFrame) -> None:
        """Page for all alerts available now."""
        self.consumer.begin()
        once = events.dropDuplicates(["event_id"]).select("event_id", "application", F.unix_micros("date").alias("date"))
        try:
            drain(once.writeStream.foreachBatch(self._take), self._checkpoint)
        except Exception as err:
            self.consumer.signal("_FAILED", {"error": str(err)})
            raise
        self.consumer.signal("_COMPLETE")

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if self.consumer.acknowledged(batch_id):
            return
        arrived = self._kept.write("arrived", batch_id, batch)
        before = self._kept.read("reached", _REACHED, batch_id).first()
        reached = F.lit(before.reached if before else None).cast("long")
        timed = whole_table_totals(arrived, order=[F.col("event_id")], maxes=["date"]).withColumn(
            "at", F.greatest("date_running", reached))
        times = timed.groupBy("application", "at").agg(F.min("event_id").alias("event_id"), F.count(F.lit(1)).alias("n"))
        known = self._paged.read(batch_id).join(times.select("application").distinct(), "application", "left_semi")
        pause = self._pause
        chosen = self._kept.write("chosen", batch_id, (
            times.unionByName(known.withColumn("event_id", F.lit(None).cast("long"))).select(_STEP.names)
            .repartition("application")
            .sortWithinPartitions("application", F.col("event_id").isNotNull(), "at")
            .mapInArrow(lambda rows: _choose_pages(rows, pause), "application string, event_id long, at long, n long")))
        self._paged.upsert(chosen.filter("event_id is null"), batch_id)
        latest = arrived.agg(F.greatest(F.max("date"), reached).alias("reached"))
        self._kept.write("reached", batch_id + 1, latest)
        pages = (chosen.filter("event_id is not null").withColumn("slot", md5_slot("event_id", self._slots))
                 .join(self._on_call, "slot")
                 .select("event_id", "application", F.timestamp_micros("at").alias("paged_at"),
                         F.col("n").alias("n_held"), "engineer", "email"))
        self.consumer.deliver(pages, batch_id)

    def pages(self) -> DataFrame:
        """All pages that the consumer has acknowledged."""
        return self.consumer.content()


def run_stream_throttled_pages(spark: SparkSession, tables: str) -> DataFrame:
    pager = ThrottledPager(spark, run_dir(spark, "throttled_pages"), read_table(spark, tables, "on_call"))
    pager.run(read_table_stream(spark, tables, "pager_events"))
    return pager.pages()
