"""Approximate jobs against exact answers computed from the same tables, within their stated tolerances."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from countwise.plans import flow_jobs, text_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _distinct_lines(folder):
    seen = {}
    for r in pq.read_table(f"{folder}/text_lines.parquet").to_pylist():
        seen[(r["file_id"], r["line_no"])] = r["line"]
    return seen


def _rank_ok(values, v, target, tol):
    values = sorted(values)
    lo = next(i for i, x in enumerate(values) if x == v) + 1
    hi = len(values) - next(i for i, x in enumerate(reversed(values)) if x == v)
    return lo - tol <= target <= hi + tol


def test_vocabulary_within_five_percent(spark, folder):
    vocab = defaultdict(set)
    for (f, _), line in _distinct_lines(folder).items():
        vocab[f].update(w for w in line.split(" ") if w)
    got = {r.file_id: r.n_distinct for r in text_jobs.run_approx_distinct_words(spark, folder).collect()}
    assert got.keys() == vocab.keys()
    for f, words in vocab.items():
        assert abs(got[f] - len(words)) <= 0.05 * len(words), f


def test_line_length_quantiles_within_one_percent_of_rank(spark, folder):
    lengths = defaultdict(list)
    for (f, _), line in _distinct_lines(folder).items():
        lengths[f].append(len(line))
    got = {r.file_id: (r.p50, r.p90) for r in text_jobs.run_line_length_quantiles(spark, folder).collect()}
    for f, vals in lengths.items():
        n = len(vals)
        assert _rank_ok(vals, got[f][0], math.ceil(0.5 * n), 0.01 * n), f
        assert _rank_ok(vals, got[f][1], math.ceil(0.9 * n), 0.01 * n), f


def test_median_within_one_percent_of_rank(spark, folder):
    streams = defaultdict(dict)
    for r in pq.read_table(f"{folder}/ticks.parquet").to_pylist():
        streams[r["stream_id"]][r["seq"]] = r["x"]
    got = {r.stream_id: r.median for r in flow_jobs.run_approx_median_per_stream(spark, folder).collect()}
    for s, elems in streams.items():
        vals = list(elems.values())
        assert _rank_ok(vals, got[s], math.ceil(len(vals) / 2), 0.01 * len(vals)), s
