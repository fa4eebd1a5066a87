"""Routing, decoding and the keyed replays against plain-Python models, on the tables and on built rows."""

import pyarrow.parquet as pq
import pytest

import request_model as m
from conftest import data_dir
from countwise.functions import records as rc
from countwise.plans import inventory_jobs as inv
from countwise.plans import registry_jobs as reg
from countwise.plans import request_jobs as rj
from countwise.sources.tables import HTTP_REQUESTS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _log(folder):
    return pq.read_table(f"{folder}/http_requests.parquet").to_pylist()


def test_guitar_routes(spark, folder):
    from countwise.sources.tables import read_table
    got = {r.req_id: r.asDict() for r in rj.guitar_commands(read_table(spark, folder, "http_requests")).collect()}
    expected = dict(m.routed_log(_log(folder), rj.GUITAR_HOST, m.route_guitar))
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert {c: got[k][c] for c in e} == e, k


def test_player_routes(spark, folder):
    from countwise.sources.tables import read_table
    got = {r.req_id: r.asDict() for r in rj.player_commands(read_table(spark, folder, "http_requests")).collect()}
    expected = dict(m.routed_log(_log(folder), rj.PLAYER_HOST, m.route_player))
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert {c: got[k][c] for c in e} == e, k


# Made-up requests for the test: each line exercises one routing rule.
BUILT = [
    (1, "inventory.shop.example", "POST", "/api/guitar/inventory?id=7&quantity=%2B5", None),
    (2, "inventory.shop.example", "POST", "/api/guitar/inventory?id=7&quantity=+5", None),
    (3, "inventory.shop.example", "POST", "/api/guitar/inventory?id=7&id=8&quantity=-2", None),
    (4, "inventory.shop.example", "GET", "/api/guitar/inventory?inStock=TrUe", None),
    (5, "inventory.shop.example", "GET", "/api/guitar/inventory?inStock=yes", None),
    (6, "inventory.shop.example", "GET", "/api/guitar?", None),
    (7, "inventory.shop.example", "GET", "/api/guitar?colour=red", None),
    (8, "inventory.shop.example", "GET", "/api/guitar?id=abc", None),
    (9, "inventory.shop.example", "POST", "/api/guitar", '{"make": "A", "model": "B"}'),
    (10, "inventory.shop.example", "POST", "/api/guitar", '{"make": "A", "model": 3}'),
    (11, "inventory.shop.example", "POST", "/api/guitar", '{"make": "A", "model": "B", "quantity": 2.0}'),
    (12, "inventory.shop.example", "POST", "/api/guitar", '{"make": "A", "model": "B"} trailing'),
    (13, "inventory.shop.example", "POST", "/api/guitar", '\n {"model": "B", "make": "A", "quantity": 3}\n'),
    (14, "inventory.shop.example", "DELETE", "/api/guitar?id=1", None),
    (15, "inventory.shop.example", "POST", "/api/guitar/inventory?id=99999999999999999999&quantity=1", None),
    (16, "arena.game.example", "GET", "/api/player/class", None),
    (17, "arena.game.example", "GET", "/api/player/class/Dark%20Knight", None),
    (18, "arena.game.example", "GET", "/api/player/a+b%C5%9D", None),
    (19, "arena.game.example", "GET", "/api/player/?nickname=x+y", None),
    (20, "arena.game.example", "GET", "/api/player/", None),
    (21, "arena.game.example", "PUT", "/api/player", '{"nickname": "n", "characterClass": "c", "level": 1}'),
    (22, "arena.game.example", "POST", "/api/player/extra", '{"nickname": "n", "characterClass": "c", "level": 1}'),
    (23, "arena.game.example", "DELETE", "/api/player", '{"nickname": "n", "characterClass": "c", "level": "1"}'),
    (24, "arena.game.example", "POST", "/api/player", '{"nickname": "n", "characterClass": "c", "level": 3000000000}'),
    (25, "arena.game.example", "GET", "/api/players", None),
    (26, "arena.game.example", "GET", "/api/player/a/b", None),
    (27, "arena.game.example", "POST", "/api/player", '{"nickname": null, "characterClass": "c", "level": 1}'),
]


def test_built_requests(spark):
    from datetime import datetime
    data = [(i, datetime(2026, 2, 1), h, meth, u, b) for i, h, meth, u, b in BUILT]
    df = spark.createDataFrame(data, HTTP_REQUESTS)
    guitars = {r.req_id: r.asDict() for r in rj.guitar_commands(df).collect()}
    players = {r.req_id: r.asDict() for r in rj.player_commands(df).collect()}
    for i, h, meth, u, b in BUILT:
        got = guitars[i] if h == rj.GUITAR_HOST else players[i]
        exp = (m.route_guitar if h == rj.GUITAR_HOST else m.route_player)(meth, u, b)
        assert {c: got[c] for c in exp} == exp, (i, u)
    assert guitars[1]["quantity"] == 5 and guitars[2]["status"] == 400 and guitars[3]["id"] == 7
    assert guitars[13]["status"] == 200 and guitars[12]["status"] == 400 and guitars[9]["quantity"] == 0
    assert players[17]["character_class"] == "Dark Knight" and players[18]["nickname"] == "a+bŝ"
    assert players[21]["status"] == 405 and players[22]["command"] == "add_player"


def test_json_decode_reports_errors(spark):
    df = spark.createDataFrame([('{"make": "A"}',), ("{broken",), ("[1]",), (None,), ('{"make": "A", "model": "B", "quantity": null}',)],
                               "body string")
    got = [r.d for r in df.select(rc.decode_guitar("body").alias("d")).collect()]
    assert [g.valid for g in got] == [False] * 5
    assert [g.error for g in got] == ["missing model", "malformed JSON", "not a JSON object", "missing body",
                                      "quantity is not a JSON int"]


def test_json_encode_round_trip(spark):
    import json
    # Made-up records for the test, with quotes, backslashes, control and non-ASCII characters.
    data = [(1, 'Qu"ote', "back\\slash\t", -3), (2, "ŝtorm ω", "🙂", 0)]
    df = spark.createDataFrame(data, "id long, make string, model string, quantity long")
    out = rj.guitar_json_encode(df).collect()
    for (i, mk, md, q), r in zip(data, out):
        assert json.loads(r.json) == {"make": mk, "model": md, "quantity": q}
        assert ": " not in r.json and "\\u" not in r.json.replace("\\u0009", "")
    back = rj.guitar_json_encode(df).select(rc.decode_guitar("json").alias("d")).collect()
    assert [(b.d.make, b.d.model, b.d.quantity) for b in back] == [(mk, md, q) for _, mk, md, q in data]


def test_inventory_replays_match_sequential_model(spark, folder):
    guitars = pq.read_table(f"{folder}/guitars.parquet").to_pylist()
    commands = m.routed_log(_log(folder), rj.GUITAR_HOST, m.route_guitar)
    final, creates, history, lookups = m.replay_guitars(guitars, commands)
    assert sorted(tuple(r) for r in inv.run_guitar_inventory_replay(spark, folder).collect()) == \
        sorted(tuple(g.values()) for g in final.values())
    assert sorted(tuple(r) for r in inv.run_insert_with_ids(spark, folder).collect()) == sorted(creates)
    assert sorted(tuple(r) for r in inv.run_guitar_stock_history(spark, folder).collect()) == sorted(history)
    assert sorted(tuple(r) for r in inv.run_lookup_guitars(spark, folder).collect()) == sorted(lookups)


def test_registry_replays_match_sequential_model(spark, folder):
    players = pq.read_table(f"{folder}/players.parquet").to_pylist()
    commands = m.routed_log(_log(folder), rj.PLAYER_HOST, m.route_player)
    final, lookups = m.replay_players(players, commands)
    assert sorted(tuple(r) for r in reg.run_player_registry_replay(spark, folder).collect()) == \
        sorted(tuple(p.values()) for p in final.values())
    assert sorted(tuple(r) for r in reg.run_lookup_players(spark, folder).collect()) == sorted(lookups)
    top = sorted(final.values(), key=lambda p: (-p["level"], [-ord(c) for c in p["nickname"]]))[:10]
    got = reg.run_top_players_by_level(spark, folder).orderBy("rank").collect()
    assert [(r.nickname, r.level) for r in got] == [(p["nickname"], p["level"]) for p in top]


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_inventory_reports_match_sequential_model(spark, folder):
    guitars = pq.read_table(f"{folder}/guitars.parquet").to_pylist()
    commands = m.routed_log(_log(folder), rj.GUITAR_HOST, m.route_guitar)
    final = [tuple(g.values()) for g in m.replay_guitars(guitars, commands)[0].values()]
    assert _tuples(inv.run_list_guitars(spark, folder)) == sorted(g[1:] for g in final)
    assert _tuples(inv.run_guitars_in_stock(spark, folder)) == sorted(g[1:] for g in final if g[3] > 0)
    assert _tuples(inv.run_guitars_out_of_stock(spark, folder)) == sorted(g[1:] for g in final if g[3] == 0)
    makes = {g[1]: [x[3] for x in final if x[1] == g[1]] for g in final}
    assert _tuples(inv.run_stock_by_make(spark, folder)) == sorted(
        (k, len(q), sum(q), sum(x > 0 for x in q), sum(x == 0 for x in q)) for k, q in makes.items())
    added = [(c["id"], c["quantity"]) for _, c in commands if c["command"] == "add_quantity" and c["status"] == 200]
    assert _tuples(inv.run_adjust_quantity(spark, folder)) == sorted(
        (g["id"], g["make"], g["model"], g["quantity"] + sum(q for i, q in added if i == g["id"])) for g in guitars)


def test_registry_reports_match_sequential_model(spark, folder):
    players = pq.read_table(f"{folder}/players.parquet").to_pylist()
    commands = m.routed_log(_log(folder), rj.PLAYER_HOST, m.route_player)
    final = [tuple(p.values()) for p in m.replay_players(players, commands)[0].values()]
    assert _tuples(reg.run_list_players(spark, folder)) == sorted(final)
    some = final[0][1]
    assert _tuples(reg.run_players_by_class(spark, folder, some)) == sorted(p for p in final if p[1] == some)
    levels = {p[1]: [x[2] for x in final if x[1] == p[1]] for p in final}
    assert _tuples(reg.run_players_per_class(spark, folder)) == sorted(
        (k, len(v), pytest.approx(sum(v) / len(v))) for k, v in levels.items())
    only_adds = m.replay_players(players, [c for c in commands if c[1]["command"] == "add_player"])[0]
    assert _tuples(reg.run_upsert_by_key(spark, folder)) == sorted(tuple(p.values()) for p in only_adds.values())
    only_removes = m.replay_players(players, [c for c in commands if c[1]["command"] == "remove_player"])[0]
    assert _tuples(reg.run_delete_by_key(spark, folder)) == sorted(tuple(p.values()) for p in only_removes.values())


def test_stockouts_match_sequential_model(spark, folder):
    received = {r["req_id"]: r["received_at"] for r in _log(folder)}
    stock = {g["id"]: g["quantity"] for g in pq.read_table(f"{folder}/guitars.parquet").to_pylist()}
    found = {i: [[None, None, 0]] for i, q in stock.items() if q <= 0}
    for req_id, c in m.routed_log(_log(folder), rj.GUITAR_HOST, m.route_guitar):
        i, was = c["id"], stock.get(c["id"], 1)
        if c["status"] == 200 and c["command"] == "create_guitar":
            i, was = max(stock, default=-1) + 1, 1
            stock[i] = c["quantity"]
        elif c["status"] == 200 and c["command"] == "add_quantity" and i in stock:
            stock[i] += c["quantity"]
        elif c["status"] == 200 and c["command"] == "find_guitar" and was <= 0:
            found[i][-1][2] += 1
        if i in stock and stock[i] <= 0 < was:
            found.setdefault(i, []).append([req_id, None, 0])
        elif i in stock and was <= 0 < stock[i]:
            found[i][-1][1] = req_id
    expected = {(i, n): (a, b, received.get(a), received.get(b), k)
                for i, some in found.items() for n, (a, b, k) in enumerate(some, 1)}
    got = inv.run_guitar_stockouts(spark, folder).toArrow().to_pylist()
    assert {tuple(r.values())[:2]: tuple(r.values())[2:] for r in got} == expected and len(got) == len(expected)


def test_record_history_matches_sequential_model(spark, folder):
    versions = {p["nickname"]: [[p["character_class"], p["level"], None, None]]
                for p in pq.read_table(f"{folder}/players.parquet").to_pylist()}
    for req_id, c in m.routed_log(_log(folder), rj.PLAYER_HOST, m.route_player):
        if c["status"] == 200 and c["command"] in ("add_player", "remove_player"):
            own = versions.setdefault(c["nickname"], [])
            if own and own[-1][3] is None:
                own[-1][3] = req_id
            if c["command"] == "add_player":
                own.append([c["character_class"], c["level"], req_id, None])
    expected = {(name, n, *v) for name, own in versions.items() for n, v in enumerate(own, 1)}
    got = [tuple(r) for r in reg.run_player_record_history(spark, folder).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_json_decode_jobs_match_model(spark, folder):
    log = {r["req_id"]: r for r in _log(folder)}
    from countwise.sources.tables import read_table
    df = read_table(spark, folder, "http_requests")
    guitar = {r.req_id: r for r in rj.guitar_json_decode(df).collect()}
    player = {r.req_id: r for r in rj.player_json_decode(df).collect()}
    want_g = {k: m.decode(r["body"], m.GUITAR_FIELDS) for k, r in log.items()
              if r["host"] == rj.GUITAR_HOST and r["method"] == "POST" and r["uri"].partition("?")[0] == "/api/guitar"}
    want_p = {k: m.decode(r["body"], m.PLAYER_FIELDS) for k, r in log.items()
              if r["host"] == rj.PLAYER_HOST and r["method"] in ("POST", "DELETE") and r["body"] is not None}
    assert guitar.keys() == want_g.keys() and player.keys() == want_p.keys()
    for k, (ok, vals, err) in want_g.items():
        g = guitar[k]
        assert (g.valid, g.error) == (ok, err), k
        if ok:
            assert (g.make, g.model, g.quantity) == (vals[0], vals[1], vals[2] if vals[2] is not None else 0)
    for k, (ok, vals, err) in want_p.items():
        p = player[k]
        assert (p.valid, p.error) == (ok, err), k
        if ok:
            assert (p.nickname, p.character_class, p.level) == tuple(vals)


# Made-up requests for the test: values that a lax parser would let through.
@pytest.mark.parametrize("host, method, uri, body, command, status", [
    (rj.GUITAR_HOST, "POST", "/api/guitar/inventory?id=7&quantity=5%0A", None, "add_quantity", 400),
    (rj.GUITAR_HOST, "POST", "/api/guitar/inventory?id=7%0A&quantity=5", None, "add_quantity", 400),
    (rj.GUITAR_HOST, "POST", "/api/guitar", '{"make":"A","model":"B"}] junk', "create_guitar", 400),
    (rj.GUITAR_HOST, "POST", "/api/guitar", '{"make":"A","model":"B"}, {', "create_guitar", 400),
    (rj.GUITAR_HOST, "POST", "/api/guitar", ' {"make":"A","model":"B"} ', "create_guitar", 200),
    (rj.PLAYER_HOST, "POST", "/api/player", '{"nickname":"a","characterClass":"Elf","level":1}]]', "add_player", 400),
    (rj.PLAYER_HOST, "GET", "/api/player/cl%61ss/Elf", None, "players_by_class", 200),
    (rj.PLAYER_HOST, "GET", "/api/player/class/%ZZ", None, "players_by_class", 400),
])
def test_strict_requests(spark, host, method, uri, body, command, status):
    log = spark.createDataFrame([(1, host, method, uri, body)],
                                "req_id long, host string, method string, uri string, body string")
    routed = rj.guitar_commands(log) if host == rj.GUITAR_HOST else rj.player_commands(log)
    assert [(r.command, r.status) for r in routed.collect()] == [(command, status)]
    model = m.route_guitar if host == rj.GUITAR_HOST else m.route_player
    assert (model(method, uri, body)["command"], model(method, uri, body)["status"]) == (command, status)
