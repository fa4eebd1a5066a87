"""Importance sampling against a plain count of the same features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countwise.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 100 for r in runs]


def expected(docs, target, longest):
    own = Counter(b for _, t in docs for b in features(t, longest)[1])
    other = Counter(b for t in target for b in features(t, longest)[1])
    all_own, all_other = own.total(), other.total()
    gain = [math.floor(1000 * math.log((other[b] + 1) * (all_own + 100) / ((own[b] + 1) * (all_other + 100))))
            for b in range(100)]
    rows = []
    for doc_id, text in docs:
        n, found = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, n, len(found), weight, score))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (r[4] is None, -(r[4] or 0), r[0] or 0, r[3], r[2]))
    drawn = Counter((*r, rank) for rank, r in enumerate(able[: 10 * len(able) // 100], 1))
    return drawn, Counter(rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_sample(spark, monkeypatch, longest):
    monkeypatch.setattr(sampling, "_PIECE", 300)  # cuts most texts
    rng = random.Random(5)
    words = ["The", "of", "naïve", "x1", "ÉTÉ", "漢字", "don't", "a-b"] + [f"word{i}" for i in range(40)]
    docs = [(i, rng.choice([" ", "\n", ". "]).join(rng.choices(words, k=rng.choice([0, 5, 19, 20, 60, 400]))))
            for i in range(400)]
    docs += [(500, None), (501, ""), (502, "q" * 5000), docs[7], docs[7], (None, " ".join(words * 3)), (503, "... !\0")]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(30)] + [None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = sampling.sample_towards(frame, aim, longest=longest, buckets=100).collect()
    drawn, rows = expected(docs, target, longest)
    assert Counter(tuple(r)[:5] for r in got) == rows
    assert Counter(tuple(r) for r in got if r["rank"]) == drawn and len(drawn) > 15


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert sampling.sample_towards(nothing, one).count() == 0
    assert sampling.sample_towards(one, nothing).first()["rank"] is None


def test_checksums():
    texts = [b"", b"a", b"b", b"123456789", "é".encode(), b"x" * 1000]
    assert sampling.crc32_by_length(texts).tolist() == [zlib.crc32(t) for t in texts]
