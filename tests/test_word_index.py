"""Lookups in stored indexes: the same rows as a full scan, from few files."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows
from countwise.operators.sorted_table import SortedTable
from countwise.plans import word_index as word_index_module
from countwise.plans.text_jobs import word_frequencies
from countwise.plans.word_index import WORD_INDEX, stored_index, word_index
from countwise.session import run_dir
from countwise.sources.tables import TEXT_LINES, read_table


@pytest.fixture(scope="module")
def index(spark):
    index = stored_index(spark, run_dir(spark, "word_index_test"))
    index.write(word_index(read_table(spark, data_dir("sf0.01"), "text_lines")), rows_per_file=2_000)
    return index


def test_a_lookup_reads_few_files_and_finds_what_a_scan_finds(index):
    every_file = len(index.read().inputFiles())
    frequent = index.read().groupBy("word").count().orderBy("count", ascending=False).first().word
    for wanted in ([frequent], ["the", "a", "no such word"], ["　"], ["it's", 'a "quoted" \\ word']):
        found = index.find(wanted)
        assert rows(found) == rows(index.read().filter(F.col("word").isin(wanted)))
        assert len(found.inputFiles()) < every_file / 2
    assert every_file > 10


def test_blocks_add_up_to_the_word_frequencies(spark, index):
    totals = index.read().groupBy("word").sum("n")
    assert rows(totals) == rows(word_frequencies(read_table(spark, data_dir("sf0.01"), "text_lines")))


def test_lines_of_several_blocks_copies_and_odd_texts(spark):
    lines = [(1, 9_999, "b a b", None), (1, 10_000, "b", None), (1, 10_000, "b", None), (2, 0, "", None),
             (2, 1, None, None), (2, 2, "  ", None), (2, 3, "b\tc", None), (1, 9_998, "b", None)]
    got = word_index(spark.createDataFrame(lines, TEXT_LINES))
    assert rows(got) == [("a", 1, 0, [9_999], 1), ("b", 1, 0, [9_998, 9_999], 3), ("b", 1, 1, [10_000], 1),
                         ("b\tc", 2, 0, [3], 1)]


def test_a_longer_corpus_is_dealt_to_more_tasks(spark, monkeypatch):
    lines = spark.createDataFrame([(i, 0, f"a b c{i}", None) for i in range(400)], TEXT_LINES)
    monkeypatch.setattr(word_index_module, "TASK_BYTES", 50)
    found = word_index(lines)
    assert found.select(F.spark_partition_id()).distinct().count() > 40
    assert found.count() == 1200


def test_the_first_and_last_value_of_each_file(spark):
    table = SortedTable(spark, run_dir(spark, "ends_test"), WORD_INDEX, "word", ["file_id"])
    table.write(spark.createDataFrame([(w, i, 0, [1], 1) for i in range(50) for w in (None, "b", "a", "é", "")], WORD_INDEX),
                rows_per_file=20)
    plain = table.read().groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("word").alias("first"), F.max("word").alias("last")).filter("first is not null")
    assert rows(table._ends()) == rows(plain) and plain.count() > 5


def test_an_empty_table_and_null_keys(spark):
    empty = SortedTable(spark, run_dir(spark, "sorted_test"), WORD_INDEX, "word")
    empty.write(spark.createDataFrame([], WORD_INDEX))
    assert empty.read().count() == 0 and empty.find(["a"]).count() == 0 and empty.find([]).count() == 0
    empty.write(spark.createDataFrame([(None, 1, 0, [1], 1), ("a", 1, 0, [1], 1)], WORD_INDEX))
    assert empty.read().count() == 2 and rows(empty.find(["a"])) == [("a", 1, 0, [1], 1)]
