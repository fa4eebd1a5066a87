"""Units of stock matched first in, first out, against queues that take one request at a time."""

from collections import deque
from datetime import datetime

import pyarrow.parquet as pq
import pytest

import request_model as m
from conftest import data_dir
from countwise.plans import inventory_jobs as inv
from countwise.plans.request_jobs import GUITAR_HOST


def _ageing(moves):
    """``moves``: ``(req_id, quantity)`` of one guitar in order. Matches them with two queues."""
    waiting, owed, numbers, out = deque(), deque(), [0, 0], []
    for req_id, quantity in moves:
        mine, others, side = (waiting, owed, 0) if quantity > 0 else (owed, waiting, 1)
        left, n = abs(quantity), numbers[side]
        numbers[side] += left
        while left and others:
            other, units, _ = others[0]
            met = min(left, units)
            out.append((n + 1, met, "sold", *((req_id, other) if side == 0 else (other, req_id))))
            n, left = n + met, left - met
            if met == units:
                others.popleft()
            else:
                others[0] = (other, units - met, others[0][2] + met)
        if left:
            mine.append((req_id, left, n + 1))
    return (out + [(n, units, "in_stock", r, None) for r, units, n in waiting]
            + [(n, units, "owed", None, r) for r, units, n in owed])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ageing_matches_queues(spark, name):
    folder = data_dir(name)
    log = pq.read_table(f"{folder}/http_requests.parquet").to_pylist()
    received = {r["req_id"]: r["received_at"] for r in log}
    moves = {g["id"]: [(None, g["quantity"])] for g in pq.read_table(f"{folder}/guitars.parquet").to_pylist()}
    for req_id, c in m.routed_log(log, GUITAR_HOST, m.route_guitar):
        if c["status"] == 200 and c["command"] == "create_guitar":
            moves[max(moves, default=-1) + 1] = [(req_id, c["quantity"])]
        elif c["status"] == 200 and c["command"] == "add_quantity" and c["id"] in moves:
            moves[c["id"]].append((req_id, c["quantity"]))
    expected = {(i, *row, received.get(row[3]), received.get(row[4])) for i, own in moves.items() for row in _ageing(own)}
    got = [tuple(r.values()) for r in inv.run_guitar_stock_ageing(spark, folder).toArrow().to_pylist()]
    assert set(got) == expected and len(got) == len(expected)
    assert {r[3] for r in got} == {"sold", "in_stock", "owed"}


def test_small_stocks_and_an_empty_log(spark):
    guitars = spark.createDataFrame([(1, "a", "b", 5), (2, "a", "b", 0), (3, "a", "b", -2)], inv.GUITARS)
    at = datetime(2026, 2, 1)
    commands = spark.createDataFrame(
        [(10, 200, "add_quantity", 1, None, None, -3), (11, 200, "add_quantity", 1, None, None, -4),
         (12, 200, "add_quantity", 1, None, None, 2), (13, 200, "add_quantity", 2, None, None, 0),
         (14, 400, "add_quantity", 2, None, None, 9)],
        "req_id long, status int, command string, id long, make string, model string, quantity long")
    received = spark.createDataFrame([(i, at) for i in range(10, 15)], "req_id long, received_at timestamp")
    rest = (3, 1, 2, "owed", None, None)
    assert sorted(tuple(r)[:6] for r in inv.stock_ageing(guitars, commands, received).collect()) == [
        (1, 1, 3, "sold", None, 10), (1, 4, 2, "sold", None, 11), (1, 6, 2, "sold", 12, 11), rest]
    assert sorted(tuple(r)[:6] for r in inv.stock_ageing(guitars, commands.limit(0), received).collect()) == [
        (1, 1, 5, "in_stock", None, None), rest]
