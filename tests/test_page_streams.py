"""Throttled paging against a pager that takes one alert at a time, over batch splits, copies, failures and restarts."""

import hashlib
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, norm, rows
from countwise.session import run_dir
from countwise.sources.tables import PAGER_EVENTS, read_table
from countwise.streaming.page_streams import PAGES, ThrottledPager, run_stream_throttled_pages


def _expected(events, roster):
    now, last, held, out = datetime.min, {}, {}, []
    for event_id, app, at in sorted({(e["event_id"], e["application"], e["date"].replace(tzinfo=None)) for e in events}):
        now = max(now, at)
        if app in last and now - last[app] < timedelta(minutes=30):
            held[app] += 1
            continue
        who = roster[int(hashlib.md5(str(event_id).encode()).hexdigest()[:8], 16) % len(roster)]
        out.append((event_id, app, now, held.get(app, 0), *who))
        last[app], held[app] = now, 0
    return sorted(out, key=repr)


def _tables(folder):
    roster = {r["slot"]: (r["engineer"], r["email"]) for r in pq.read_table(f"{folder}/on_call.parquet").to_pylist()}
    return pq.read_table(f"{folder}/pager_events.parquet").to_pylist(), roster


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pages_match_a_pager_kept_by_hand(spark, name):
    got = run_stream_throttled_pages(spark, data_dir(name))
    assert got.schema == PAGES and rows(got) == _expected(*_tables(data_dir(name)))


def test_failed_batches_restarts_and_copies_change_nothing(spark, monkeypatch):
    folder, source = data_dir("sf0.01"), run_dir(spark, "pages_source")
    events = read_table(spark, folder, "pager_events")
    ids = sorted({r.event_id for r in events.select("event_id").collect()})
    edges = [-1, ids[150], ids[151], ids[900], ids[-1]]
    state, roster = run_dir(spark, "pages_state"), read_table(spark, folder, "on_call")

    def land(n, low, high):
        events.filter(f"event_id > {low} and event_id <= {high}").coalesce(1).write.parquet(f"{source}/part-{n}")

    def pager():
        return ThrottledPager(spark, state, roster)

    def arriving():
        return (spark.readStream.schema(PAGER_EVENTS).option("maxFilesPerTrigger", "1")
                .option("recursiveFileLookup", "true").parquet(source))

    land(0, edges[0], edges[1])
    pager().run(arriving())
    first = rows(pager().pages())
    land(1, edges[1], edges[2])
    land(2, edges[2], edges[3])
    broken = pager()
    deliver, calls = broken.consumer.deliver, []

    def lose_the_second(batch, batch_id):
        calls.append(batch_id)
        if len(calls) == 2:
            batch.write.parquet(f"{broken.consumer.root}/batch={batch_id}")
            raise OSError("the consumer went away before it acknowledged")
        deliver(batch, batch_id)

    monkeypatch.setattr(broken.consumer, "deliver", lose_the_second)
    with pytest.raises(Exception, match="went away"):
        broken.run(arriving())
    expected = _expected(*_tables(folder))
    seen = rows(broken.pages())
    assert set(first) <= set(seen) < set(expected) and "_FAILED" in broken.consumer.signals()
    assert all(page[0] <= edges[2] for page in seen)
    land(3, edges[3], edges[4])
    events.limit(100).coalesce(1).write.parquet(f"{source}/part-4")
    pager().run(arriving())
    assert rows(pager().pages()) == expected and "_COMPLETE" in pager().consumer.signals()


def test_ties_late_alerts_and_an_exact_pause(spark):
    at = datetime(2026, 2, 1)
    minutes = [(1, "a", 0), (2, "a", 0), (3, "b", 29), (4, "a", 5), (5, "a", 30), (6, "a", 59), (7, "b", 1), (8, "a", 60)]
    source = run_dir(spark, "pages_source")
    spark.createDataFrame([(i, app, None, at + timedelta(minutes=m)) for i, app, m in minutes], PAGER_EVENTS).write.parquet(source)
    pager = ThrottledPager(spark, run_dir(spark, "pages_state"), read_table(spark, data_dir("sf0.01"), "on_call"))
    assert pager.pages().count() == 0
    pager.run(spark.readStream.schema(PAGER_EVENTS).parquet(source))
    got = sorted(norm(r)[:4] for r in pager.pages().collect())
    assert got == [(1, "a", at, 0), (3, "b", at + timedelta(minutes=29), 0), (5, "a", at + timedelta(minutes=30), 2),
                   (7, "b", at + timedelta(minutes=59), 0), (8, "a", at + timedelta(minutes=60), 1)]
