"""Explicit schemas and readers for the tables the jobs consume.

Nothing is inferred: every read passes a ``StructType``, so a file with a drifted
schema fails loudly instead of silently changing types. Column pruning and
filter pushdown still reach the parquet scan because the readers return plain
``spark.read.parquet`` relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TEXT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

COUNT_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

GUITARS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

PLAYERS = T.StructType([
    T.StructField("nickname", T.StringType()),
    T.StructField("character_class", T.StringType()),
    T.StructField("level", T.IntegerType()),
])

HTTP_REQUESTS = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("body", T.StringType()),
])

PAGER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("application", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

ON_CALL = T.StructType([
    T.StructField("slot", T.IntegerType()),
    T.StructField("engineer", T.StringType()),
    T.StructField("email", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("x", T.LongType()),
])

ACTOR_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "text_lines": TEXT_LINES,
    "text_files": TEXT_FILES,
    "count_jobs": COUNT_JOBS,
    "guitars": GUITARS,
    "players": PLAYERS,
    "http_requests": HTTP_REQUESTS,
    "pager_events": PAGER_EVENTS,
    "on_call": ON_CALL,
    "ticks": TICKS,
    "actor_messages": ACTOR_MESSAGES,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: every parquet file of the table is one input file.

    The table may be one file ``<name>.parquet`` lying among other tables (then only
    files with that name are picked up) or a folder ``<name>.parquet/`` that new part
    files land in.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(at) and store.getFileStatus(at).isFile()
