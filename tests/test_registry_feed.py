"""Daily changes of the registry against a registry that takes one request at a time."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import request_model as m
from conftest import data_dir, rows
from countwise.operators.sinks import stored_bytes
from countwise.plans.registry_feed import RegistryFeed, run_registry_daily_changes, with_log_day
from countwise.plans.registry_jobs import changes, run_player_registry_replay
from countwise.plans.request_jobs import PLAYER_HOST, player_commands
from countwise.session import run_dir
from countwise.sources.tables import read_table


def _expected(folder):
    log = {r["req_id"]: r for r in pq.read_table(f"{folder}/http_requests.parquet").to_pylist()}
    commands = dict(m.routed_log(log.values(), PLAYER_HOST, m.route_player))
    now = {p["nickname"]: (p["character_class"], p["level"]) for p in pq.read_table(f"{folder}/players.parquet").to_pylist()}
    before, day, out = dict(now), date.min, set()

    def end_of_day():
        for name in before.keys() | now.keys():
            old, new = before.get(name), now.get(name)
            if old != new:
                change = "added" if old is None else "removed" if new is None else "changed"
                out.add((day, name, change, *(new or (None, None))))

    for req_id in sorted(log):
        today = max(day, log[req_id]["received_at"].date())
        if today != day:
            end_of_day()
            before, day = dict(now), today
        c = commands.get(req_id, {"status": None})
        if c["status"] == 200 and c["command"] == "add_player":
            now[c["nickname"]] = (c["character_class"], c["level"])
        elif c["status"] == 200 and c["command"] == "remove_player":
            now.pop(c["nickname"], None)
    end_of_day()
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_match_a_registry_kept_by_hand(spark, name):
    got = [tuple(r) for r in run_registry_daily_changes(spark, data_dir(name)).collect()]
    expected = _expected(data_dir(name))
    assert set(got) == expected and len(got) == len(expected)
    assert {r[2] for r in got} == {"added", "removed", "changed"}


def test_days_published_one_by_one_and_again(spark):
    folder = data_dir("sf0.01")
    log = read_table(spark, folder, "http_requests")
    logged = with_log_day(changes(player_commands(log)), log).checkpoint()
    days = sorted(r.day for r in logged.select("day").distinct().collect())[:4]
    feed = RegistryFeed(spark, run_dir(spark, "feed_test"))
    feed.begin(read_table(spark, folder, "players"))
    published = []
    for day in days:
        todays = logged.filter(F.col("day") == day)
        published.append(rows(feed.publish(todays)))
        versions = [rows(feed.registry(d)) for d in days if d <= day]
        assert rows(feed.publish(todays)) == published[-1]
        assert [rows(feed.registry(d)) for d in days if d <= day] == versions
    whole = RegistryFeed(spark, run_dir(spark, "feed_test"))
    whole.begin(read_table(spark, folder, "players"))
    assert rows(whole.publish(logged.filter(F.col("day") <= days[-1]))) == sorted(sum(published, []), key=repr)
    assert rows(whole.registry()) == rows(feed.registry()) == versions[-1]
    whole.publish(logged.filter(F.col("day") > days[-1]))
    assert rows(whole.registry()) == rows(run_player_registry_replay(spark, folder))


def test_a_day_writes_what_it_changes(spark):
    players = spark.range(100_000).select(F.sha2(F.col("id").cast("string"), 256).alias("nickname"),
                                          F.lit("Bard").alias("character_class"), F.lit(1).alias("level"))
    feed = RegistryFeed(spark, run_dir(spark, "feed_test"))
    feed.begin(players)
    held = stored_bytes(spark, feed.root)
    state = "struct<present:boolean,character_class:string,level:int>"
    logged = spark.createDataFrame([("new", 1, (True, "Bard", 3), date(2026, 2, 1)), ("new", 2, (False, None, None), date(2026, 2, 2)),
                                    ("brief", 3, (True, "Bard", 3), date(2026, 2, 2)), ("brief", 4, (False, None, None), date(2026, 2, 2))],
                                   f"nickname string, req_id long, state {state}, day date")
    assert rows(feed.publish(logged)) == [(date(2026, 2, 1), "new", "added", "Bard", 3),
                                          (date(2026, 2, 2), "new", "removed", None, None)]
    assert stored_bytes(spark, feed.root) - held < held / 100
    assert feed.registry(date(2026, 2, 1)).count() == 100_001 and feed.registry().count() == 100_000
    assert feed.publish(logged.limit(0)).count() == 0
