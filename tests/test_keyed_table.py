"""Keyed tables: versions, repeated batches, deletions, and files that grow with the changes."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from countwise.operators.keyed_table import KeyedTable
from countwise.operators.sinks import committed_versions, stored_bytes, version_path
from countwise.session import run_dir


@pytest.fixture
def table(spark):
    schema = spark.createDataFrame([], "k string, v long").schema
    return KeyedTable(spark, run_dir(spark, "keyed_table_test"), schema, ["k"])


def test_every_version_against_a_plain_dictionary(spark, table):
    assert table.read().count() == 0
    table.begin(spark.createDataFrame([(f"k{i}", i) for i in range(10)], "k string, v long"))
    table.begin(spark.createDataFrame([("ignored", 0)], "k string, v long"))
    expected = [{f"k{i}": i for i in range(10)}]
    for batch in range(8):
        changed = [(f"k{(batch * 3 + i) % 14}", 100 * batch + i, i % 4 != 0) for i in range(5)]
        if batch % 3 == 0:  # a batch that failed after its write, and comes again
            table.upsert(spark.createDataFrame([("k1", -1, True)], "k string, v long, here boolean"), batch, "here")
        table.upsert(spark.createDataFrame(changed, "k string, v long, here boolean"), batch, "here")
        new = expected[-1] | {k: v for k, v, here in changed if here}
        expected.append({k: v for k, v in new.items() if (k, False) not in [(c[0], c[2]) for c in changed]})
        assert dict(rows(table.read())) == expected[-1]
    assert [dict(rows(table.read(n))) for n in range(8)] == expected[:-1]


def test_a_batch_writes_what_it_changes(spark, table):
    table.begin(spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.col("id").alias("v")))
    held = stored_bytes(spark, table.root)
    for batch in range(5):
        table.upsert(table.read().limit(3), batch)
    assert stored_bytes(spark, table.root) - held < held / 100
    assert committed_versions(spark, f"{table.root}/full") == [0]
    half = table.read().filter("v % 2 = 0").withColumn("v", -F.col("v"))
    for batch in range(5, 9):
        table.upsert(half, batch)
    copies = committed_versions(spark, f"{table.root}/full")
    assert 1 < len(copies) < 4 and stored_bytes(spark, version_path(f"{table.root}/full", copies[-1])) > held / 2
    assert table.read().count() == 200_000 and table.read().filter("v < 0").count() == 99_999
