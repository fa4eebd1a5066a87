"""Stream jobs equal their batch forms across batch splits, restarts, arrival order and replayed input."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows
from countwise.plans import flow_jobs, inventory_jobs, registry_jobs, text_jobs
from countwise.plans.request_jobs import guitar_commands, player_commands
from countwise.session import shared_dir
from countwise.sources.tables import HTTP_REQUESTS, TEXT_LINES, TICKS, read_table
from countwise.streaming import flow_streams, keyed_streams, word_streams

SF = "sf0.01"


def _scratch(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _split_into_files(df, folder, key, parts, reverse=False):
    """Write ``df`` as ``parts`` parquet files cut by ranges of ``key``, named in arrival order."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    for n, i in enumerate(order):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        df.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{n:04d}")
    return folder


def _stream(spark, folder, schema, per_trigger=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(per_trigger))
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture(scope="module")
def tables():
    return data_dir(SF)


def test_stream_word_count_over_many_batches_with_copies(spark, tables):
    lines = read_table(spark, tables, "text_lines").withColumn("_us", F.unix_micros("loaded_at"))
    folder = _split_into_files(lines.drop("_us").withColumn("_us", F.unix_micros("loaded_at")),
                               _scratch(spark, "lines"), "_us", 4)
    # a later file repeats some lines, as a repeated delivery would
    read_table(spark, tables, "text_lines").limit(50).coalesce(1).write.parquet(f"{folder}/part-9999")
    got = word_streams.stream_word_count(spark, _stream(spark, folder, TEXT_LINES), _scratch(spark, "swc"))
    assert rows(got) == rows(text_jobs.corpus_word_count(read_table(spark, tables, "text_lines")))


def test_resumable_count_stops_and_resumes(spark, tables):
    lines = read_table(spark, tables, "text_lines")
    folder = _scratch(spark, "resume-src")
    halves = lines.randomSplit([0.5, 0.5], seed=7)
    halves[0].coalesce(1).write.parquet(f"{folder}/part-0")
    state = _scratch(spark, "resume-state")
    job = word_streams.ResumableWordCount(spark, state)
    job.run(_stream(spark, folder, TEXT_LINES))
    first = {r.file_id: r.lines_done for r in job.progress().collect()}
    assert sum(first.values()) == text_jobs.line_tokens(halves[0]).count()
    halves[1].coalesce(1).write.parquet(f"{folder}/part-1")
    halves[0].limit(100).coalesce(1).write.parquet(f"{folder}/part-2")
    word_streams.ResumableWordCount(spark, state).run(_stream(spark, folder, TEXT_LINES))
    expected = text_jobs.file_word_count(lines).withColumnRenamed("n_lines", "lines_done")
    assert rows(job.progress()) == rows(expected.select("file_id", "lines_done", "n_words"))
    fresh = word_streams.ResumableWordCount(spark, _scratch(spark, "resume-fresh"))
    assert fresh.progress().count() == 0


def test_registry_stream_ignores_arrival_order(spark, tables):
    log = read_table(spark, tables, "http_requests")
    folder = _split_into_files(log, _scratch(spark, "log-rev"), "req_id", 5, reverse=True)
    log.limit(200).coalesce(1).write.parquet(f"{folder}/part-9999")
    players = read_table(spark, tables, "players")
    got = keyed_streams.stream_player_registry(spark, players, _stream(spark, folder, HTTP_REQUESTS),
                                               _scratch(spark, "reg"))
    assert rows(got) == rows(registry_jobs.replay_registry(players, player_commands(log)))


def test_registry_stream_keeps_one_state_row_per_nickname(spark, tables):
    log = read_table(spark, tables, "http_requests")
    folder = _scratch(spark, "log-state")
    log.coalesce(1).write.parquet(folder)
    state = _scratch(spark, "reg-state")
    keyed_streams.stream_player_registry(spark, read_table(spark, tables, "players"),
                                         _stream(spark, folder, HTTP_REQUESTS), state)
    kept = spark.read.format("statestore").load(f"{state}/checkpoint").count()
    assert kept == registry_jobs.changes(player_commands(log)).select("nickname").distinct().count()


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]])
def test_inventory_stream_in_any_arrival_order_with_replayed_rows(spark, tables, order):
    log = read_table(spark, tables, "http_requests")
    folder = _scratch(spark, "log")
    size = log.agg(F.max("req_id")).first()[0] // 4 + 1
    for n, part in enumerate(order):
        # neighbouring parts overlap: some requests of a part arrive with the first one
        here = F.when(F.col("req_id") % 11 == 0, order[0]).otherwise(F.floor(F.col("req_id") / size))
        log.filter(here == part).coalesce(1).write.parquet(f"{folder}/part-{n:04d}")
    log.filter(F.col("req_id") % 5 == 0).coalesce(1).write.parquet(f"{folder}/part-9999")
    guitars = read_table(spark, tables, "guitars")
    got = keyed_streams.stream_guitar_inventory(spark, guitars, _stream(spark, folder, HTTP_REQUESTS),
                                                _scratch(spark, "inv"))
    assert rows(got) == rows(inventory_jobs.replay_inventory(guitars, guitar_commands(log)))


def test_acked_delivery_signals_and_exactly_once(spark, tables):
    ticks = read_table(spark, tables, "ticks")
    folder = _split_into_files(ticks, _scratch(spark, "ticks"), "seq", 3)
    ticks.limit(300).coalesce(1).write.parquet(f"{folder}/part-9999")
    state = _scratch(spark, "acked")
    got = flow_streams.acked_delivery(spark, _stream(spark, folder, TICKS), state)
    assert rows(got) == rows(flow_jobs.elements(ticks))
    signals = flow_streams.AckedConsumer(spark, f"{state}/consumer").signals()
    assert "_INIT" in signals and "_COMPLETE" in signals and "_FAILED" not in signals
    assert len([s for s in signals if s.startswith("_ACK_")]) == 4


def test_acked_delivery_resumes_after_a_failure(spark, tables, monkeypatch):
    ticks = read_table(spark, tables, "ticks")
    folder, state = _split_into_files(ticks, _scratch(spark, "ticks-r"), "seq", 3), _scratch(spark, "acked-r")
    deliver, consumer = flow_streams.AckedConsumer.deliver, flow_streams.AckedConsumer(spark, f"{state}/consumer")

    def failing(self, batch, batch_id):
        if batch_id == 1:
            batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")  # stored, but never acknowledged
            raise RuntimeError("lost the consumer")
        deliver(self, batch, batch_id)

    monkeypatch.setattr(flow_streams.AckedConsumer, "deliver", failing)
    with pytest.raises(Exception, match="lost the consumer"):
        flow_streams.acked_delivery(spark, _stream(spark, folder, TICKS), state)
    assert consumer.signals() == ["_ACK_00000000", "_FAILED", "_INIT"]
    assert 0 < consumer.content().count() < flow_jobs.elements(ticks).count() / 2
    monkeypatch.setattr(flow_streams.AckedConsumer, "deliver", deliver)
    got = flow_streams.acked_delivery(spark, _stream(spark, folder, TICKS), state)
    assert rows(got) == rows(flow_jobs.elements(ticks))
    assert consumer.signals() == [f"_ACK_0000000{n}" for n in range(3)] + ["_COMPLETE", "_INIT"]


def test_fold_sum_stream_matches_batch(spark, tables):
    ticks = read_table(spark, tables, "ticks")
    folder = _split_into_files(ticks, _scratch(spark, "ticks-f"), "stream_id", 3, reverse=True)
    ticks.limit(500).coalesce(1).write.parquet(f"{folder}/part-9999")
    got = flow_streams.stream_fold_sum(spark, _stream(spark, folder, TICKS), _scratch(spark, "fold"))
    assert rows(got) == rows(flow_jobs.fold_sum(ticks))


def test_hourly_alert_counts_stream_counts_late_alerts(spark, tables):
    from countwise.plans import alert_jobs
    from countwise.sources.tables import PAGER_EVENTS
    events = read_table(spark, tables, "pager_events")
    # files in arrival order, so alerts raised hours earlier arrive in later batches
    folder = _split_into_files(events, _scratch(spark, "alerts"), "event_id", 4)
    events.limit(100).coalesce(1).write.parquet(f"{folder}/part-9999")
    got = flow_streams.stream_alert_counts_by_hour(spark, _stream(spark, folder, PAGER_EVENTS),
                                                   _scratch(spark, "hourly"))
    assert rows(got) == rows(alert_jobs.alert_counts_by_hour(events))


def test_load_sessions_stream_counts_late_lines(spark, tables):
    lines = read_table(spark, tables, "text_lines")
    # dealt by line number, so later files hold lines loaded before those of earlier ones
    folder = _split_into_files(lines, _scratch(spark, "sessions"), "line_no", 3, reverse=True)
    lines.limit(50).coalesce(1).write.parquet(f"{folder}/part-9999")
    got = word_streams.stream_idle_flush(spark, _stream(spark, folder, TEXT_LINES), _scratch(spark, "flush"))
    assert rows(got) == rows(text_jobs.idle_flush(lines))


def test_file_count_stream_counts_each_file_once(spark, tables):
    files = read_table(spark, tables, "text_files")
    folder = _scratch(spark, "files")
    files.coalesce(1).write.parquet(f"{folder}/part-0")
    files.limit(5).coalesce(1).write.parquet(f"{folder}/part-1")
    got = word_streams.stream_file_word_count(spark, _stream(spark, folder, files.schema), _scratch(spark, "fwc"))
    assert rows(got) == rows(text_jobs.file_body_counts(files).select("file_id", "n_lines", "n_words").distinct())
