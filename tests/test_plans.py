"""Physical plans: pruning and pushdown reach the scan, no Python runs in the core jobs, and limits apply before shuffles."""

import pytest

from conftest import data_dir
from countwise.plans import alert_jobs, flow_jobs, text_jobs
from countwise.plans.request_jobs import guitar_commands
from countwise.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_flagship_reads_only_needed_columns_and_stays_in_jvm(spark, tables):
    p = plan(text_jobs.corpus_word_count(read_table(spark, tables, "text_lines")))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string>" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_offset_filter_is_pushed_to_parquet(spark, tables):
    p = plan(text_jobs.lines_from_offset(read_table(spark, tables, "text_lines"), 3))
    assert "GreaterThanOrEqual(line_no,3)" in p


def test_application_filter_is_pushed_to_parquet(spark, tables):
    p = plan(alert_jobs.alerts_for_application(read_table(spark, tables, "pager_events"), "x"))
    assert "EqualTo(application,x)" in p


def test_take_first_limits_before_the_shuffle(spark, tables):
    p = plan(flow_jobs.take_first(read_table(spark, tables, "ticks"), 5))
    assert "WindowGroupLimit" in p


def test_per_file_running_total_never_uses_a_single_partition_for_rows(spark, tables):
    p = plan(text_jobs.running_word_count(read_table(spark, tables, "text_lines")))
    assert "SinglePartition" not in p


def test_word_counts_from_offsets_and_progress_marks_scan_the_text_once(spark, tables):
    lines = read_table(spark, tables, "text_lines")
    for df in (text_jobs.progress_marks(lines),
               text_jobs.word_count_from_offset(read_table(spark, tables, "count_jobs"), lines)):
        assert "text_lines" not in plan(df)  # only the checkpoint of the counted lines is read


def test_request_routing_has_no_python(spark, tables):
    p = plan(guitar_commands(read_table(spark, tables, "http_requests")))
    assert "Python" not in p
