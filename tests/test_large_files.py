"""Large files read in splits against the same files read whole."""

import random
import re

import pytest

from countwise.session import run_dir
from countwise.sources.largefiles import _records, read_large_files


def plain_lines(data):
    """``(line_no, start_byte, line)`` of every line, one after another."""
    found, at = [], 0
    for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", data):
        if m.start() < len(data):
            found.append((len(found), m.start(), m.group(1).decode()))
    return found


@pytest.fixture(params=["1", "200"], ids=["all files may be cut", "files up to 200 bytes stay whole"])
def small_splits(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("211", request.param)):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_lines_of_files_cut_anywhere(spark, small_splits):
    rng = random.Random(6)
    parts = ["a", "é", "漢字", " ", "\t", "word", "\r\n", "\r\n", "\n", "\r", "\r\n\r\n", "\r\r\n", "　", "x" * 40]
    files = {f"f{i}.txt": "".join(rng.choices(parts, k=rng.choice([3, 80, 900]))).encode() for i in range(25)}
    files |= {"empty.txt": b"", "one.txt": b"\n", "mark.txt": "﻿first\r\n\r\nsecond".encode() + b"\r\nx" * 200,
              "only.txt": "﻿".encode() + b"\n", "end.txt": b"a\r\n" * 300, "last.txt": b"\n" * 250 + b"z",
              "short.txt": "\ufefffirst\r\n\r\nsecond\rthird\r\n".encode()}
    folder = run_dir(spark, "large_files")
    jvm = spark.sparkContext._jvm
    store = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for name, data in files.items():
        out = store.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), True)
        out.write(bytearray(data))
        out.close()
    assert _records(spark, folder).select("path", "split").distinct().count() > 2 * len(files)
    found = {}
    for r in read_large_files(spark, folder).collect():
        found.setdefault(r.path.rsplit("/", 1)[1], []).append((r.line_no, r.start_byte, r.line))
    assert {k: sorted(v) for k, v in found.items()} == {k: plain_lines(v) for k, v in files.items() if v}
