"""The stored totals table against a plain count, however the lines are split into merges."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows
from countwise.plans import text_jobs
from countwise.plans.totals_table import FileTotalsTable
from countwise.session import run_dir
from countwise.sources.tables import read_table


@pytest.mark.parametrize("first", ["hour(loaded_at) < 12", "loaded_at < '2026-02-10 07:00:00'", "file_id < 0"])
def test_rest_of_a_period_merged_in_part_is_counted(spark, first):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "text_lines")
    table = FileTotalsTable(spark, run_dir(spark, "totals_test"))
    table.merge(lines.filter(first))
    table.merge(lines)
    assert not table.merge(lines)
    expected = text_jobs.run_file_word_count(spark, folder)
    got = table.totals().select("file_id", "n_lines", "n_words")
    assert rows(got) == rows(expected.select("file_id", "n_lines", "n_words"))
    assert got.agg(F.sum("n_lines")).first()[0] > 1000


def test_files_merged_one_after_another(spark):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "text_lines")
    files = [r.file_id for r in lines.select("file_id").distinct().orderBy("file_id").limit(4).collect()]
    table = FileTotalsTable(spark, run_dir(spark, "totals_test"))
    for file_id in files:  # their lines landed in turn, within the same days
        assert table.merge(lines.filter(F.col("file_id") == file_id))
    assert not table.merge(lines.filter(F.col("file_id").isin(files)))
    expected = text_jobs.run_file_word_count(spark, folder).filter(F.col("file_id").isin(files))
    assert rows(table.totals().select("file_id", "n_lines", "n_words")) == rows(
        expected.select("file_id", "n_lines", "n_words"))


def test_stopped_count_resumes(spark):
    from countwise.sources.tables import read_table_stream
    from countwise.streaming.word_streams import ResumableWordCount
    folder = data_dir("sf0.001")
    state = run_dir(spark, "stopped_count")
    stopped = ResumableWordCount(spark, state)
    stopped.start(read_table_stream(spark, folder, "text_lines"))
    stopped.stop()
    resumed = ResumableWordCount(spark, state)
    resumed.run(read_table_stream(spark, folder, "text_lines"))
    expected = text_jobs.run_file_word_count(spark, folder).select("file_id", "n_lines", "n_words")
    assert rows(resumed.progress().select("file_id", "lines_done", "n_words")) == rows(expected)
