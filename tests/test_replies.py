"""Replies to logged requests against services that answer one request at a time."""

import json

import pyarrow.parquet as pq
import pytest

import request_model as m
from conftest import data_dir
from countwise.plans import reply_jobs
from countwise.plans.request_jobs import GUITAR_HOST, PLAYER_HOST


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _got(df):
    replies = df.collect()
    assert len({r.req_id for r in replies}) == len(replies)
    return {r.req_id: (r.status, r.body and json.loads(r.body)) for r in replies}


def test_inventory_replies(spark, folder):
    store, last, expected = {g["id"]: dict(g) for g in _table(folder, "guitars")}, None, {}
    for req_id, c in m.routed_log(_table(folder, "http_requests"), GUITAR_HOST, m.route_guitar):
        status, body, command = c["status"], None, c["command"]
        if status == 200 and command == "create_guitar":
            new = max(store, default=-1) + 1
            store[new], last = dict(id=new, make=c["make"], model=c["model"], quantity=c["quantity"]), req_id
        elif status == 200 and command == "add_quantity" and c["id"] in store:
            store[c["id"]]["quantity"] += c["quantity"]
            last = req_id
        elif status == 200 and command == "find_guitar":
            g = store.get(c["id"])
            status, body = (200, {k: g[k] for k in ("make", "model", "quantity")}) if g else (404, None)
        elif status == 200 and command in ("list_guitars", "stock_filter"):
            some = [g for g in store.values() if command == "list_guitars"
                    or (g["quantity"] > 0 if c["in_stock"] else g["quantity"] == 0)]
            body = {"count": len(some), "last_change": last}
        expected[req_id] = (status, body)
    assert _got(reply_jobs.run_guitar_request_responses(spark, folder)) == expected


def test_registry_replies(spark, folder):
    store = {p["nickname"]: (p["character_class"], p["level"]) for p in _table(folder, "players")}
    last, expected = {}, {}
    for req_id, c in m.routed_log(_table(folder, "http_requests"), PLAYER_HOST, m.route_player):
        status, body, command, name = c["status"], None, c["command"], c["nickname"]
        if status == 200 and command in ("add_player", "remove_player"):
            if name in store:
                last[None] = last[store.pop(name)[0]] = req_id
            if command == "add_player":
                store[name] = (c["character_class"], c["level"])
                last[None] = last[c["character_class"]] = req_id
        elif status == 200 and command == "find_player":
            p = store.get(name)
            status, body = (200, {"nickname": name, "characterClass": p[0], "level": p[1]}) if p else (404, None)
        elif status == 200:
            of = c["character_class"] if command == "players_by_class" else None
            body = {"count": sum(of in (None, p[0]) for p in store.values()), "last_change": last.get(of)}
        expected[req_id] = (status, body)
    assert _got(reply_jobs.run_player_request_responses(spark, folder)) == expected
