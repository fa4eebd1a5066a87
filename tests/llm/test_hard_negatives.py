"""Hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.llm import hard_negatives as mining


def expected(rows, positives=5, negatives=3):
    usable = [(i, lab, [np.floor(256 * np.float64(np.float32(x))) for x in v]) for i, v, lab in rows
              if None not in (i, v, lab) and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, _, v in usable)
    points = np.array([v + [0.0] * (width - len(v)) for _, _, v in usable]).astype(np.int64)
    out = []
    for at, (anchor, label, _) in enumerate(usable):
        if anchor % 10:
            continue
        scores = points @ points[at]
        order = sorted((n for n in range(len(usable)) if n != at), key=lambda n: (-scores[n], usable[n][0]))
        for p in [n for n in order if usable[n][1] == label][:positives]:
            fits = [n for n in order if usable[n][1] != label and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out += [(anchor, usable[p][0], rank, usable[n][0], int(scores[p]), int(scores[n]))
                    for rank, n in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows, shard_bytes", [(20, 4000), (2048, 64 << 20)])
def test_hard_negatives(spark, monkeypatch, leaf_rows, shard_bytes):
    monkeypatch.setattr(mining, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(mining, "SHARD_BYTES", shard_bytes)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + 0.3 * rng.normal(size=6)).tolist(), int(rng.integers(3))) for i in range(600)]
    rows += [(1000 + i, centres[0].tolist(), i % 2) for i in range(150)]  # many copies of one vector
    rows += [(2000, None, 1), (2010, [float("nan")] * 6, 1), (2020, [None] * 6, 1), (2030, [1.0], 1), (2040, [], 0),
             (2050, [1.0] * 6, None), (None, [1.0] * 6, 1), (2060, [float("inf")] * 6, 1), (2070, [0.0] * 6, 2),
             (2080, [1000.0] * 6, 7), rows[3], rows[3]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("leaf", F.lit("clash"))
    got = mining.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    wanted = expected(rows)
    assert sorted(map(tuple, got.collect())) == wanted and len(wanted) > 500
    assert mining.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_leaves_subtrees_out():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(40, 8)) * 10, 50, axis=0) + rng.normal(size=(2000, 8)) / 10
    tree = mining.HyperplaneTree()
    tree.grow(vectors, 60, 8, rng)
    leaf = tree.place(vectors)
    inner, outer = np.full(100, 0.2), np.full(100, 2.0)
    reached = tree.reached(vectors[:100], inner, outer)
    away = mining.distances(vectors[:100], vectors)
    inside = (away >= 0.2) & (away <= 2.0)
    assert all(reached[a, leaf[inside[a]]].all() for a in range(100)) and inside.any()
    assert reached.mean() < 0.2
