"""Reading raw text files of any size as numbered lines, in splits.

Spark cuts a large file into splits and reads them in parallel, so no task holds more
than its split. What is missing then is where a split stands: its first line number and
byte. Both follow from the line counts and bytes of the splits before it. So large files are
read twice, once for one row of sums per split and once for the lines themselves. Files that
are never cut need no sums: each is read once, and a task holds one of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.operators.sinks import write_table

SMALL_FILE_BYTES = 1 << 20
_BATCH_LINES = 10_000
_SPLIT = ["path", "split"]
_BOM = "\ufeff"
_PLACED = "path string, split long, line_no long, start_byte long, line string"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between line feeds, with the file and the split it comes from."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                    F.col("_metadata.file_size").alias("file_bytes"), "value"))


def _uncut_bytes(spark: SparkSession) -> int:
    """Files up to this size are read whole: Spark's splits have at least the smaller of these two settings."""
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return min(SMALL_FILE_BYTES, *(as_bytes(spark.conf.get(f"spark.sql.files.{name}"))
                                   for name in ("maxPartitionBytes", "openCostInBytes")))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The batches cut where another file or split begins, each piece with its path and split."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        new = np.zeros(batch.num_rows - 1, dtype=bool)
        for name in _SPLIT:
            new |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield (batch["path"][start].as_py(), batch["split"][start].as_py()), batch.slice(start, end - start)


def _lines(records: pa.Array) -> tuple[pa.Array, np.ndarray, int]:
    """The lines of successive records, the byte each starts at, and the bytes of all records."""
    text = records.cast(pa.large_string())
    # A carriage return just before the line feed belongs to it.
    lines = pc.split_pattern(pc.replace_substring_regex(text, r"\r\z", ""), "\r")
    owner, flat = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
    whole = np.concatenate(([0], np.cumsum(pc.binary_length(text).to_numpy() + 1)))
    inside = np.concatenate(([0], np.cumsum(pc.binary_length(flat).to_numpy() + 1)))
    first = np.searchsorted(owner, owner)  # the first line of the same record
    return flat, whole[owner] + inside[:-1] - inside[first], int(whole[-1])


def _placed(key: tuple[str, int], line_no: int, starts: np.ndarray, lines: pa.Array) -> Iterator[pa.RecordBatch]:
    """Rows of ``_PLACED`` for lines that follow one another from ``line_no`` on."""
    for at in range(0, len(lines), _BATCH_LINES):
        part = lines[at:at + _BATCH_LINES]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(key[0], len(part)), pa.repeat(pa.scalar(key[1], pa.int64()), len(part)),
             pa.array(line_no + at + np.arange(len(part))), pa.array(starts[at:at + _BATCH_LINES]), part.cast(pa.string())],
            names=[*_SPLIT, "line_no", "start_byte", "line"])


def _place_in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line numbers and bytes within the split. A task reads its splits one after another."""
    split, line_no, byte = None, 0, 0
    for key, piece in _pieces(batches):
        if key != split:
            split, line_no, byte = key, 0, 0
        lines, starts, size = _lines(piece["value"])
        yield from _placed(key, line_no, byte + starts, lines)
        line_no, byte = line_no + len(lines), byte + size


def _place_in_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line numbers and bytes within files that are not cut."""
    for key, pieces in groupby(_pieces(batches), key=itemgetter(0)):
        held = [(piece["value"], piece["file_bytes"][0].as_py()) for _, piece in pieces]
        lines, starts, size = _lines(pa.concat_arrays([value for value, _ in held]))
        # Spark leaves a byte order mark out. Only then does a file have 2 bytes or more beyond its lines.
        if held[0][1] - size >= 2:
            starts = np.concatenate(([0], starts[1:] + 3))
            lines = pa.concat_arrays([pa.array([_BOM + lines[0].as_py()], lines.type), lines[1:]])
        yield from _placed(key, 0, starts, lines)


def read_large_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, line_no, start_byte, line)`` for every line of every file below ``folder``.

    Lines end at ``\\r\\n``, ``\\n`` or ``\\r``; a terminator at the end of the file begins no
    further line, and an empty file has none. ``line_no`` counts from 0, and ``start_byte`` is
    the number of bytes before the line. Everything else is left as it is, a byte order mark
    included. A file is cut at line feeds only, so one that has none is read by one task.
    ``path`` is the file's URI.
    """
    records, uncut = _records(spark, folder), _uncut_bytes(spark)
    small = records.filter(F.col("file_bytes") <= uncut).mapInArrow(_place_in_files, _PLACED)
    return small.drop("split").union(_read_in_splits(records.filter(F.col("file_bytes") > uncut)))


def _read_in_splits(records: DataFrame) -> DataFrame:
    body = F.regexp_replace("value", r"\r\z", "")
    breaks = F.octet_length(body) - F.octet_length(F.replace(body, F.lit("\r"), F.lit("")))
    sums = records.groupBy(*_SPLIT).agg(
        F.sum(F.octet_length("value") + 1).alias("bytes"), F.sum(breaks + 1).alias("lines"), F.max("file_bytes").alias("size"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # As in small files, 2 bytes or more beyond the lines are a byte order mark.
    marked = F.max("size").over(Window.partitionBy("path")) - F.sum("bytes").over(Window.partitionBy("path")) >= 2
    starts = sums.select(
        *_SPLIT, F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("first_line"),
        (F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) + F.when(marked, 3).otherwise(0)).alias("first_byte"))
    lines = records.select(*_SPLIT, "value").mapInArrow(_place_in_splits, _PLACED)
    begins = (F.col("first_byte") == 3) & (F.col("first_line") == 0) & (F.col("start_byte") == 0)
    return lines.join(starts, _SPLIT).select(
        "path", (F.col("first_line") + F.col("line_no")).alias("line_no"),
        F.when(begins, 0).otherwise(F.col("first_byte") + F.col("start_byte")).alias("start_byte"),
        F.when(begins, F.concat(F.lit(_BOM), "line")).otherwise(F.col("line")).alias("line"))


def load_large_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the lines of all files below ``folder`` to ``table`` as Parquet, for counts that start in mid-file."""
    return write_table(read_large_files(spark, folder), table)
