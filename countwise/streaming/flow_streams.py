"""Element streams (``ticks``) and alerts (``pager_events``) processed as they arrive."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.hashing import md5_slot
from countwise.functions.timefn import hour_of
from countwise.operators.keyed_table import KeyedTable
from countwise.session import run_dir
from countwise.sources.tables import read_table, read_table_stream
from countwise.streaming.runner import drain, upsert_per_batch

STREAM_TOTALS = T.StructType([T.StructField("stream_id", T.LongType()),
                              T.StructField("total", T.LongType())])
ELEMENTS = T.StructType([T.StructField("stream_id", T.LongType()),
                         T.StructField("seq", T.LongType()),
                         T.StructField("x", T.LongType())])


def stream_fold_sum(spark: SparkSession, ticks: DataFrame, state: str) -> DataFrame:
    """Per-stream sums kept current; repeated deliveries are dropped across batches."""
    sums = (ticks.dropDuplicates(["stream_id", "seq"]).groupBy("stream_id")
            .agg(F.sum("x").cast("bigint").alias("total")))
    table = KeyedTable(spark, f"{state}/totals", STREAM_TOTALS, ["stream_id"])
    drain(sums.writeStream.outputMode("update").foreachBatch(upsert_per_batch(table)), f"{state}/checkpoint")
    return table.read()


def run_stream_fold_sum(spark: SparkSession, tables: str) -> DataFrame:
    return stream_fold_sum(spark, read_table_stream(spark, tables, "ticks"),
                           run_dir(spark, "stream_fold_sum"))


class AckedConsumer:
    """A consumer that acknowledges each delivered batch, with init, complete and fail signals.

    Signals are small marker files in ``root``: ``_INIT`` before the first batch of a run,
    ``_ACK_<n>`` once batch ``n`` is stored in ``batch=<n>``, ``_COMPLETE`` at
    the end of input and ``_FAILED`` with the error. Those of a run carry its number, so
    what an earlier run ended with says nothing about this one. The streaming engine hands
    over batch ``n + 1`` only after batch ``n``'s handler returned, so each
    acknowledgement gates the next batch; a replayed batch overwrites its own
    folder, so no element is stored twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = ELEMENTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def begin(self) -> None:
        """Start a run: whatever the last one signalled is past."""
        self._create(f"_INIT.{self._run() + 1}")

    def signal(self, name: str, payload: dict | None = None) -> None:
        """Signal something about the current run."""
        self._create(f"{name}.{self._run()}", payload)

    def _run(self) -> int:
        return max((int(n.split(".")[1]) for n in self._files() if n.startswith("_INIT.")), default=0)

    def _create(self, name: str, payload: dict | None = None) -> None:
        jvm, fs = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}"), True)
        out.write(bytearray(json.dumps(payload or {}).encode()))
        out.close()

    def signals(self) -> list[str]:
        """Acknowledgements of all runs, and what the current run has signalled."""
        names, run = self._files(), f".{self._run()}"
        return sorted(n.removesuffix(run) for n in names if n.endswith(run) or "." not in n)

    def _files(self) -> list[str]:
        jvm, fs = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(base):
            return []
        return [s.getPath().getName() for s in fs.listStatus(base)
                if s.getPath().getName().startswith("_") and s.isFile()]

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        self._create(f"_ACK_{batch_id:08d}")

    def acknowledged(self, batch_id: int) -> bool:
        return f"_ACK_{batch_id:08d}" in self._files()

    def content(self) -> DataFrame:
        """The elements of all acknowledged batches."""
        acked = [int(n.removeprefix("_ACK_")) for n in self._files() if n.startswith("_ACK_")]
        if not acked:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/batch={n}" for n in sorted(acked)])


def acked_delivery(spark: SparkSession, ticks: DataFrame, state: str) -> DataFrame:
    """Deliver every element once to an :class:`AckedConsumer`; returns what the consumer holds."""
    consumer = AckedConsumer(spark, f"{state}/consumer")
    consumer.begin()
    elements = ticks.dropDuplicates(["stream_id", "seq"]).select("stream_id", "seq", "x")
    try:
        drain(elements.writeStream.foreachBatch(consumer.deliver), f"{state}/checkpoint")
    except Exception as err:
        consumer.signal("_FAILED", {"error": str(err)})
        raise
    consumer.signal("_COMPLETE")
    return consumer.content()


def run_acked_delivery(spark: SparkSession, tables: str) -> DataFrame:
    return acked_delivery(spark, read_table_stream(spark, tables, "ticks"), run_dir(spark, "acked_delivery"))


def stream_assign_on_call(spark: SparkSession, events: DataFrame, on_call: DataFrame,
                          state: str) -> DataFrame:
    """Enrich the alert stream with the paged engineer; one notification per alert, exactly once.

    Alerts are de-duplicated on ``event_id`` without a watermark, so late alerts
    are never dropped. The roster is a static table joined to every batch.
    """
    n_slots = on_call.count()

    paged = (events.dropDuplicates(["event_id"])
             .select("event_id", "application", md5_slot("event_id", n_slots).alias("slot"))
             .join(on_call, "slot")
             .select("event_id", "application", "engineer", "email"))
    drain(paged.writeStream.outputMode("append").format("parquet").option("path", f"{state}/notifications"),
          f"{state}/checkpoint")
    return spark.read.schema(paged.schema).parquet(f"{state}/notifications")


def run_stream_assign_on_call(spark: SparkSession, tables: str) -> DataFrame:
    return stream_assign_on_call(spark, read_table_stream(spark, tables, "pager_events"),
                                 read_table(spark, tables, "on_call"),
                                 run_dir(spark, "stream_assign_on_call"))



HOURLY_ALERTS = T.StructType([T.StructField("application", T.StringType()),
                              T.StructField("hour", T.TimestampType()),
                              T.StructField("n_alerts", T.LongType())])


def stream_alert_counts_by_hour(spark: SparkSession, events: DataFrame, state: str) -> DataFrame:
    """Alerts per application and hour of raising, updated batch by batch as alerts arrive.

    Repeated deliveries are dropped on ``event_id``; a late alert updates the
    count of its own hour, however late it arrives, because no watermark closes
    an hour. Each batch upserts the ``(application, hour)`` rows it changed.
    """
    counts = (events.dropDuplicates(["event_id"])
              .select("application", hour_of("date").alias("hour"))
              .groupBy("application", "hour").agg(F.count(F.lit(1)).alias("n_alerts")))
    table = KeyedTable(spark, f"{state}/counts", HOURLY_ALERTS, ["application", "hour"])
    drain(counts.writeStream.outputMode("update").foreachBatch(upsert_per_batch(table)), f"{state}/checkpoint")
    return table.read()


def run_stream_alert_counts_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return stream_alert_counts_by_hour(spark, read_table_stream(spark, tables, "pager_events"),
                                       run_dir(spark, "alert_counts_by_hour"))
