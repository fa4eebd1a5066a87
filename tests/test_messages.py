"""Replies to untyped messages against Python's own JSON parser."""

import json

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from countwise.plans import flow_jobs

LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def expected_reply(payload):
    if payload is None:
        return None
    try:
        v = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return str(2 * v) if LONG_MIN <= v <= LONG_MAX and LONG_MIN <= 2 * v <= LONG_MAX else None
    if isinstance(v, str):
        return "send back " + v
    return None


# Made-up payloads for the test, one per case of the reply rule.
BUILT = ['6439890000000', ' 55 ', '-0', '4611686018427387904', '4611686018427387903', '2.5', '1e3', 'true',
         'null', '', '{broken', '"a \\"q\\" \\u00fc"', '[1]', '{"a": 1}', '007', '99999999999999999999', None,
         '"x" "y"', '12 13']


def test_built_payloads(spark):
    df = spark.createDataFrame(list(enumerate(BUILT)), "msg_id long, payload string")
    got = {r.msg_id: r.reply for r in flow_jobs.transform_by_type(df).collect()}
    want = {i: expected_reply(p) for i, p in enumerate(BUILT) if expected_reply(p) is not None}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_table_payloads(spark, name):
    folder = data_dir(name)
    msgs = pq.read_table(f"{folder}/actor_messages.parquet").to_pylist()
    want = {m["msg_id"]: expected_reply(m["payload"]) for m in msgs if expected_reply(m["payload"]) is not None}
    got = {r.msg_id: r.reply for r in flow_jobs.run_transform_by_type(spark, folder).collect()}
    assert got == want
