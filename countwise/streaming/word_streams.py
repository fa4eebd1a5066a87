"""Word counts kept current as text arrives, with Structured Streaming.

Repeated deliveries are dropped with streaming ``dropDuplicates`` on the line
key. No watermark is set, because lines may land hours late and a watermark
would silently drop them; the de-duplication state is therefore one key per
line, held by the state store (RocksDB by default in
:data:`countwise.session.DEFAULT_CONF`) and partitioned across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from countwise.functions import text as tx
from countwise.plans.text_jobs import file_body_counts, load_buckets, load_sessions
from countwise.operators.keyed_table import KeyedTable
from countwise.session import run_dir
from countwise.sources.tables import read_table_stream
from countwise.streaming.runner import drain, latest, upsert_per_batch, version_per_batch

TOTALS = T.StructType([T.StructField("n_lines", T.LongType()),
                       T.StructField("total_words", T.LongType())])
SENTENCE_TOTALS = T.StructType([T.StructField("n_sentences", T.LongType()),
                                T.StructField("n_words", T.LongType())])
FILE_PROGRESS = T.StructType([T.StructField("file_id", T.LongType()),
                              T.StructField("lines_done", T.LongType()),
                              T.StructField("n_words", T.LongType())])
LOAD_BUCKETS = T.StructType([T.StructField("file_id", T.LongType()),
                             T.StructField("bucket", T.LongType()),
                             T.StructField("first", T.TimestampType()),
                             T.StructField("last", T.TimestampType()),
                             T.StructField("total", T.LongType())])


def distinct_line_tokens(lines: DataFrame, *others: str) -> DataFrame:
    """Streaming ``(file_id, line_no, n_words)`` and ``others``, each line once across all batches."""
    return (lines.select("file_id", "line_no", *others, tx.tokens("line").alias("n_words"))
            .dropDuplicates(["file_id", "line_no"]))


def _one_row(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([tuple(0 for _ in schema.fields)], schema)


def stream_word_count(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """Drain ``lines`` into running corpus totals, one version per batch; returns the latest totals."""
    totals = distinct_line_tokens(lines).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("total_words"))
    drain(totals.writeStream.outputMode("complete").foreachBatch(version_per_batch(f"{state}/totals")),
          f"{state}/checkpoint")
    return latest(spark, f"{state}/totals", TOTALS) or _one_row(spark, TOTALS)


def run_stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return stream_word_count(spark, read_table_stream(spark, tables, "text_lines"),
                             run_dir(spark, "stream_word_count"))


def stream_sentence_word_count(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """Sentence totals of every line that arrives; the count covers all input, never a partial set."""
    per_line = (lines.select("file_id", "line_no",
                             F.size(tx.sentences("line")).cast("bigint").alias("n_sentences"),
                             tx.sentence_tokens("line").alias("n_words"))
                .dropDuplicates(["file_id", "line_no"]))
    totals = per_line.agg(F.coalesce(F.sum("n_sentences"), F.lit(0)).cast("bigint").alias("n_sentences"),
                          F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("n_words"))
    drain(totals.writeStream.outputMode("complete").foreachBatch(version_per_batch(f"{state}/totals")),
          f"{state}/checkpoint")
    return latest(spark, f"{state}/totals", SENTENCE_TOTALS) or _one_row(spark, SENTENCE_TOTALS)


def run_stream_sentence_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return stream_sentence_word_count(spark, read_table_stream(spark, tables, "text_lines"),
                                      run_dir(spark, "stream_sentence_word_count"))


class ResumableWordCount:
    """A per-file word count that can be stopped and resumed.

    ``state`` holds the streaming checkpoint (which input is committed, and the
    per-line and per-file state) and the per-file totals, one version per batch.
    Starting again with the same ``state`` resumes after the last committed
    batch and reads only input not yet committed; a new ``state`` starts from
    zero.
    """

    def __init__(self, spark: SparkSession, state: str):
        self.state = state.rstrip("/")
        self._totals = KeyedTable(spark, f"{self.state}/totals", FILE_PROGRESS, ["file_id"])
        self._query: StreamingQuery | None = None

    def run(self, lines: DataFrame) -> None:
        """Count all input available now, then stop."""
        self.start(lines).awaitTermination()

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Begin to count all input available now, and return at once."""
        per_file = distinct_line_tokens(lines).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("lines_done"), F.sum("n_words").cast("bigint").alias("n_words"))
        self._query = (per_file.writeStream.outputMode("update")
                       .foreachBatch(upsert_per_batch(self._totals))
                       .option("checkpointLocation", f"{self.state}/checkpoint")
                       .trigger(availableNow=True).start())
        return self._query

    def stop(self) -> None:
        """Stop a started count. A batch cut short is counted again, once, by the next run."""
        if self._query is not None:
            self._query.stop()
            self._query = None

    def progress(self) -> DataFrame:
        """Per file: lines done (the offset to report) and tokens so far."""
        return self._totals.read()


def run_resumable_word_count(spark: SparkSession, tables: str) -> DataFrame:
    job = ResumableWordCount(spark, run_dir(spark, "resumable_word_count"))
    job.run(read_table_stream(spark, tables, "text_lines"))
    return job.progress()


def stream_file_word_count(spark: SparkSession, files: DataFrame, state: str) -> DataFrame:
    """Count each arriving file once; the output is an append-only table with exactly-once writes."""
    counts = file_body_counts(files).select("file_id", "n_lines", "n_words").dropDuplicates(["file_id"])
    drain(counts.writeStream.outputMode("append").format("parquet").option("path", f"{state}/counts"),
          f"{state}/checkpoint")
    return spark.read.schema(counts.schema).parquet(f"{state}/counts")


def run_stream_file_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return stream_file_word_count(spark, read_table_stream(spark, tables, "text_files"),
                                  run_dir(spark, "stream_file_word_count"))


def stream_idle_flush(spark: SparkSession, lines: DataFrame, state: str, gap_minutes: int = 30) -> DataFrame:
    """Load sessions of every file, kept current as lines arrive, however late.

    The stream keeps tokens per file and stretch of loading time, where a late line
    just adds to its stretch; the report joins neighbouring stretches into sessions.
    """
    per_line = distinct_line_tokens(lines, "loaded_at")
    table = KeyedTable(spark, f"{state}/buckets", LOAD_BUCKETS, ["file_id", "bucket"])
    drain(load_buckets(per_line, gap_minutes).writeStream.outputMode("update")
          .foreachBatch(upsert_per_batch(table)), f"{state}/checkpoint")
    return load_sessions(table.read(), gap_minutes)


def run_stream_idle_flush(spark: SparkSession, tables: str) -> DataFrame:
    return stream_idle_flush(spark, read_table_stream(spark, tables, "text_lines"),
                             run_dir(spark, "idle_flush"))
