"""Chunked running totals, carry-forward and sessions against brute force, with chunks small enough to cut every group."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countwise.operators.ordered import carry_forward, chunk_of, running_totals, whole_table_totals
from countwise.operators.sessions import session_buckets, sessions_of

keys = st.lists(st.tuples(st.integers(0, 3), st.integers(-20, 60), st.integers(-5, 5)),
                min_size=0, max_size=60, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=25, deadline=None)
@given(keys)
def test_partitioned_running_sums(spark, data):
    df = spark.createDataFrame(data, "k long, o long, v long")
    out = running_totals(df, partition_by=["k"], levels=[(chunk_of("o", 4), True)],
                         order=[F.col("o")], sums=["v"], maxes=["v"], position="pos")
    got = {(r.k, r.o): (r.pos, r.v_running) for r in out.collect()}
    for k, o, v in data:
        before = sorted((oo, vv) for kk, oo, vv in data if kk == k and oo <= o)
        assert got[(k, o)] == (len(before), sum(vv for _, vv in before))


@settings(max_examples=25, deadline=None)
@given(keys)
def test_global_lexicographic_position_and_exclusive_max(spark, data):
    df = spark.createDataFrame(data, "k long, o long, v long")
    out = running_totals(df, levels=[(F.col("k"), False), (chunk_of("o", 3), True)],
                         order=[F.col("o")], sums=["v"], maxes=["v"], exclusive=True, position="pos")
    order = sorted(data, key=lambda t: (-t[0], t[1]))
    expected = {}
    for i, (k, o, v) in enumerate(order):
        earlier = [vv for _, _, vv in order[:i]]
        expected[(k, o)] = (i + 1, sum(earlier), max(earlier) if earlier else None)
    got = {(r.k, r.o): (r.pos, r.v_running, r.v_running) for r in out.collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    out2 = running_totals(df, levels=[(F.col("k"), False), (chunk_of("o", 3), True)],
                          order=[F.col("o")], maxes=["v"], exclusive=True)
    assert {(r.k, r.o): r.v_running for r in out2.collect()} == {k: v[2] for k, v in expected.items()}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(0, 9))),
                max_size=50, unique_by=lambda t: (t[0], t[1])))
def test_carry_forward_is_as_of_lookup(spark, data):
    df = spark.createDataFrame(data, "k long, o long, v long")
    out = carry_forward(df, partition_by=["k"], chunk=chunk_of("o", 5), order="o", value="v", out="c")
    got = {(r.k, r.o): r.c for r in out.collect()}
    for k, o, _ in data:
        seen = [(oo, vv) for kk, oo, vv in data if kk == k and oo <= o and vv is not None]
        assert got[(k, o)] == (max(seen)[1] if seen else None)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 5000)), max_size=40))
def test_sessions_match_sequential_rule(spark, data):
    df = (spark.createDataFrame(data, "k long, t long")
          .select("k", F.timestamp_seconds("t").alias("ts"), F.lit(1).alias("one")))
    out = sessions_of(session_buckets(df, "k", "ts", "one", 300), "k", 300)
    got = sorted((r.k, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.total, r.cumulative)
                 for r in out.collect())
    expected = []
    for k in {k for k, _ in data}:
        times = sorted(t for kk, t in data if kk == k)
        starts = [i for i, t in enumerate(times) if i == 0 or t - times[i - 1] > 300]
        for a, b in zip(starts, starts[1:] + [len(times)]):
            expected.append((k, times[a], times[b - 1] + 300, b - a, b))
    assert got == sorted(expected)


@settings(max_examples=20, deadline=None)
@given(keys)
def test_whole_table_totals_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "k long, o long, v long").repartition(3)
    out = whole_table_totals(df, order=[F.col("k").desc(), F.col("o")], sums=["v"], position="pos")
    got = sorted((r.pos, r.k, r.o, r.v_running) for r in out.collect())
    order = sorted(data, key=lambda t: (-t[0], t[1]))
    assert got == [(i + 1, k, o, sum(v for _, _, v in order[: i + 1])) for i, (k, o, _) in enumerate(order)]


@settings(max_examples=12, deadline=None)
@given(keys, st.booleans())
def test_totals_of_each_key_over_ranges(spark, data, exclusive):
    df = spark.createDataFrame([(k or None, o * 70_000, v) for k, o, v in data], "k long, o long, v long").repartition(3)
    out = whole_table_totals(df, partition_by=["k"], order=[F.col("o")], sums=["v"], position="pos", exclusive=exclusive)
    out = whole_table_totals(out, partition_by=["k"], order=[F.col("o")], maxes=["v"], exclusive=exclusive, suffix="_most")
    got = sorted(((r.k or 0, r.o, r.pos, r.v_running, r.v_most) for r in out.collect()), key=repr)
    expected = []
    for k, o, _ in data:
        before = [v for kk, oo, v in data if kk == k and (oo < o or oo == o and not exclusive)]
        position = sum(kk == k and oo <= o for kk, oo, _ in data)
        expected.append((k, o * 70_000, position, sum(before), max(before, default=None)))
    assert got == sorted(expected, key=repr)


def test_partition_row_counts(spark):
    df = spark.createDataFrame([(1, 1), (1, 9), (2, 5)], "k long, o long")
    out = running_totals(df, partition_by=["k"], levels=[(chunk_of("o", 4), True)], order=[F.col("o")], count="n")
    assert sorted((r.k, r.o, r.n) for r in out.collect()) == [(1, 1, 2), (1, 9, 2), (2, 5, 1)]
