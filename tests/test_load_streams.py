"""Load sessions reported once, and counting in sittings, against their batch forms."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows, sql_rows
from countwise.plans import text_jobs
from countwise.session import run_dir
from countwise.sources.tables import TEXT_LINES, read_table
from countwise.streaming import load_streams, mark_streams

HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, data_dir("sf0.001"), "text_lines").cache()


def stream(spark, folder):
    return (spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def landed_in_parts(spark, lines, parts):
    """A folder of files in the order of loading, the last with repeated deliveries of earlier lines."""
    folder = run_dir(spark, "landed")
    edges = lines.select(F.unix_micros("loaded_at").alias("t")).approxQuantile("t", [i / parts for i in range(parts + 1)], 0)
    for n in range(parts):
        t = F.unix_micros("loaded_at")
        here = (t >= edges[n]) & ((t <= edges[n + 1]) if n == parts - 1 else (t < edges[n + 1]))
        part = lines.filter(here)
        if n == parts - 1:
            part = part.union(lines.limit(40))
        part.coalesce(1).write.parquet(f"{folder}/part-{n:03}")
    return folder


@pytest.mark.parametrize("parts, lateness", [(1, 60), (6, 0), (5, 300)])
def test_sessions_are_reported_once(spark, lines, parts, lateness):
    folder, state = landed_in_parts(spark, lines, parts), run_dir(spark, "session_reports")
    reports = load_streams.LoadSessionReports(spark, state, lateness_minutes=lateness)
    reports.run(stream(spark, folder))
    during = rows(reports.sessions())
    again = load_streams.LoadSessionReports(spark, state, lateness_minutes=lateness)  # as after a restart
    again.run(stream(spark, folder))
    again.finish()
    again.finish()
    final = rows(again.sessions())
    assert final == rows(text_jobs.idle_flush(lines))
    assert 0 < len(during) < len(final) and set(during) <= set(final)
    assert again.late_lines().count() == 0


def test_late_lines_are_set_aside(spark):
    def at(minute, line_no):
        return (1, line_no, "a b", minute * 60_000_000)

    state, folder = run_dir(spark, "session_reports"), run_dir(spark, "late_lines")
    reports = load_streams.LoadSessionReports(spark, state)
    for n, part in enumerate([[at(1000, 0), at(1030, 1), at(1061, 2)], [at(1200, 3)], [at(1050, 4), at(1091, 5), at(1092, 6)]]):
        frame = spark.createDataFrame(part, "file_id long, line_no long, line string, t long")
        frame.select("file_id", "line_no", "line", F.timestamp_micros("t").alias("loaded_at")).coalesce(1).write.parquet(
            f"{folder}/part-{n}")
        reports.run(stream(spark, folder))
    reports.finish()
    assert [r.line_no for r in reports.late_lines().orderBy("line_no").collect()] == [4, 5]
    got = reports.sessions().orderBy("session_start").select(
        (F.unix_micros("session_start") / 60_000_000).cast("int"), "n_words", "cumulative_words").collect()
    assert list(map(tuple, got)) == [(1000, 4, 4), (1061, 2, 6), (1092, 2, 8), (1200, 2, 10)]
    frame.select("file_id", (F.col("line_no") + 10).alias("line_no"), "line",
                 F.timestamp_micros("t").alias("loaded_at")).write.parquet(f"{folder}/part-9")
    with pytest.raises(Exception, match="after the end of the input"):
        reports.run(stream(spark, folder))


def test_sittings(spark, lines):
    folder = landed_in_parts(spark, lines, 3)
    count = load_streams.CountSittings(spark, run_dir(spark, "sittings"))
    first, last = lines.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    stops = sorted({d * 24 * HOUR for d in range(first // (24 * HOUR) + 1, last // (24 * HOUR) + 2, 1)} | {first + 5 * HOUR})
    for stop in stops[:3] + stops[2:]:
        count.sit(stream(spark, folder), stop)
    con = duck(data_dir("sf0.001"))
    assert rows(count.by_day()) == sql_rows(con, load_streams.WORD_COUNT_SITTINGS_SQL)
    with pytest.raises(ValueError):
        count.sit(stream(spark, folder), first)


def test_sittings_count_lines_that_come_in_late(spark, lines):
    folder, count = run_dir(spark, "landed"), load_streams.CountSittings(spark, run_dir(spark, "sittings"))
    for n, part in enumerate((1, 0)):
        lines.filter(F.col("file_id") % 2 == part).coalesce(1).write.parquet(f"{folder}/part-{n}")
        count.sit(stream(spark, folder), 1 << 60)
    done = count._kept.read("stops", load_streams._STOPS).orderBy(F.desc("lines_done")).first()
    assert (done.lines_done, done.total_words) == tuple(text_jobs.corpus_word_count(lines).first())


@pytest.mark.parametrize("parts", [1, 6])
def test_marks_come_out_once_they_are_certain(spark, lines, parts):
    # Some files skip a number, and of others the first line comes last.
    held = lines.filter("not (file_id % 3 = 1 and line_no = 3) and (file_id % 3 != 0 or line_no > 0)").union(
        lines.filter("file_id % 3 = 0 and line_no = 0").withColumn("loaded_at", F.lit("2026-03-02").cast("timestamp")))
    folder, state = landed_in_parts(spark, held, parts), run_dir(spark, "mark_reports")
    reports = mark_streams.ProgressMarkReports(spark, state)
    reports.run(stream(spark, folder))
    during = rows(reports.marks())
    again = mark_streams.ProgressMarkReports(spark, state)  # as after a restart
    again.run(stream(spark, folder))
    again.finish()
    again.finish()
    final = rows(again.marks())
    con = duck(data_dir("sf0.001"))
    con.register("held_arrow", held.toArrow())
    expected = sql_rows(con, mark_streams.STREAM_PROGRESS_MARKS_SQL.replace("text_lines", "held_arrow"))
    assert final == expected
    assert 0 < len(during) < len(final) and set(during) <= set(final)
