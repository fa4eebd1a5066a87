"""A search index of the corpus: which lines of which files hold a word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.text import words
from countwise.operators.sinks import write_table
from countwise.operators.sorted_table import SortedTable
from countwise.plans.text_jobs import DISTINCT_LINES_SQL
from countwise.session import run_dir
from countwise.sources.tables import read_table

WORD_INDEX = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("file_id", T.LongType()),
    T.StructField("block", T.LongType()), T.StructField("line_nos", T.ArrayType(T.LongType())),
    T.StructField("n", T.LongType())])

# Text that one task indexes. Its words take many times that while they are sorted.
TASK_BYTES = 16 << 20
# Lines a row may cover. A word in every line of a long file so gets many rows, none of them long.
BLOCK_LINES = 10_000


def word_index(lines: DataFrame) -> DataFrame:
    """For each word, file and block of lines: the lines that hold the word, and how often they do.

    An occurrence is one number made of its line within the block and its place in the
    line. Repeated deliveries of a line give the same numbers, which a set holds once, so
    copies need no pass of their own. Whole blocks of lines are dealt to as many tasks as the
    length of the text asks for, so the text is shuffled once, its far more numerous words
    never, and a task needs no more memory for a longer corpus.
    """
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    dealt = (lines.select("file_id", "line_no", "line", F.floor(F.col("line_no") / BLOCK_LINES).cast("bigint").alias("block"))
             .repartition(tasks, "file_id", "block"))
    occurrences = dealt.select("file_id", "block", "line_no", F.posexplode(words("line")).alias("place", "word"))
    at = F.shiftleft(F.col("line_no") - F.col("block") * BLOCK_LINES, 32) + F.col("place")
    found = occurrences.groupBy("word", "file_id", "block").agg(F.collect_set(at).alias("at"))
    in_block = F.array_distinct(F.transform("at", lambda a: F.shiftright(a, 32)))
    return found.select(
        "word", "file_id", "block",
        F.transform(F.array_sort(in_block), lambda n: n + F.col("block") * BLOCK_LINES).alias("line_nos"),
        F.size("at").cast("bigint").alias("n"))


WORD_INDEX_SQL = f"""
SELECT word, file_id, line_no // {BLOCK_LINES} AS block, list(DISTINCT line_no ORDER BY line_no) AS line_nos,
       count(*)::BIGINT AS n
FROM (SELECT file_id, line_no, unnest(string_split(line, ' ')) AS word FROM {DISTINCT_LINES_SQL})
WHERE word <> '' GROUP BY ALL
"""


def stored_index(spark: SparkSession, root: str) -> SortedTable:
    """The index kept below ``root``; ``find`` looks words up in it."""
    return SortedTable(spark, root, WORD_INDEX, "word", ["file_id", "block"])


def run_word_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the whole corpus and return the stored index."""
    index = stored_index(spark, run_dir(spark, "word_index"))
    # Sorting reads its rows twice, first to find the ranges.
    index.write(write_table(word_index(read_table(spark, tables, "text_lines")), run_dir(spark, "word_index_blocks")))
    return index.read()
