"""Every job that has reference SQL gives the same rows as DuckDB running that SQL over the same tables."""

import pytest

from conftest import data_dir, duck, rows, sql_rows
from countwise.plans import alert_jobs as alerts
from countwise.plans import flow_jobs as flows
from countwise.plans import request_jobs as requests
from countwise.plans import text_jobs as text
from countwise.plans import totals_table as totals
from countwise.plans import word_index

CASES = [
    (text.run_corpus_word_count, text.CORPUS_WORD_COUNT_SQL),
    (text.run_file_word_count, text.FILE_WORD_COUNT_SQL),
    (text.run_words_per_line, text.WORDS_PER_LINE_SQL),
    (text.run_split_sentences, text.SPLIT_SENTENCES_SQL),
    (text.run_sentence_word_count, text.SENTENCE_WORD_COUNT_SQL),
    (text.run_corpus_sentence_word_count, text.CORPUS_SENTENCE_WORD_COUNT_SQL),
    (text.run_line_count, text.LINE_COUNT_SQL),
    (text.run_lines_from_offset, text.LINES_FROM_OFFSET_SQL),
    (text.run_word_count_from_offset, text.WORD_COUNT_FROM_OFFSET_SQL),
    (text.run_running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (text.run_corpus_running_word_count, text.CORPUS_RUNNING_WORD_COUNT_SQL),
    (text.run_progress_marks, text.PROGRESS_MARKS_SQL),
    (text.run_numbered_lines, text.NUMBERED_LINES_SQL),
    (text.run_duplicate_line_deliveries, text.DUPLICATE_LINE_DELIVERIES_SQL),
    (text.run_line_anomalies, text.LINE_ANOMALIES_SQL),
    (text.run_word_frequencies, text.WORD_FREQUENCIES_SQL),
    (text.run_file_word_weights, text.FILE_WORD_WEIGHTS_SQL),
    (word_index.run_word_index, word_index.WORD_INDEX_SQL),
    (text.run_top_words, text.TOP_WORDS_SQL),
    (text.run_top_lines_by_words, text.TOP_LINES_BY_WORDS_SQL),
    (text.run_hourly_word_totals, text.HOURLY_WORD_TOTALS_SQL),
    (text.run_idle_flush, text.IDLE_FLUSH_SQL),
    (totals.run_word_totals_merge, totals.WORD_TOTALS_MERGE_SQL),
    (flows.run_map_values, flows.MAP_VALUES_SQL),
    (flows.run_double_and_take, flows.DOUBLE_AND_TAKE_SQL),
    (flows.run_take_first, flows.TAKE_FIRST_SQL),
    (flows.run_fold_sum, flows.FOLD_SUM_SQL),
    (flows.run_reduce_sum, flows.REDUCE_SUM_SQL),
    (flows.run_first_value, flows.FIRST_VALUE_SQL),
    (flows.run_last_value, flows.LAST_VALUE_SQL),
    (flows.run_sort_descending, flows.SORT_DESCENDING_SQL),
    (flows.run_recode_values, flows.RECODE_VALUES_SQL),
    (flows.run_sequence_numbers, flows.SEQUENCE_NUMBERS_SQL),
    (alerts.run_assign_on_call, alerts.ASSIGN_ON_CALL_SQL),
    (alerts.run_alerts_per_engineer, alerts.ALERTS_PER_ENGINEER_SQL),
    (alerts.run_alerts_for_application, alerts.ALERTS_FOR_APPLICATION_SQL),
    (alerts.run_alert_sessions, alerts.ALERT_SESSIONS_SQL),
    (alerts.run_latest_alert_per_application, alerts.LATEST_ALERT_PER_APPLICATION_SQL),
    (alerts.run_alert_counts_by_hour, alerts.ALERT_COUNTS_BY_HOUR_SQL),
    (alerts.run_late_alerts, alerts.LATE_ALERTS_SQL),
    (alerts.run_alert_cascades, alerts.ALERT_CASCADES_SQL),
    (requests.run_guitar_json_encode, requests.GUITAR_JSON_ENCODE_SQL),
    (requests.run_player_json_encode, requests.PLAYER_JSON_ENCODE_SQL),
    (requests.run_request_volume_by_route, requests.REQUEST_VOLUME_BY_ROUTE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert rows(job(spark, folder)) == sql_rows(con, sql)
