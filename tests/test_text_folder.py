"""Counting a folder of raw text files, empty and missing ones included."""

import pytest

from countwise.plans.text_jobs import count_text_folder
from countwise.sources.textfiles import read_text_folder

# Made-up files for the test.
FILES = {"/a.txt": "one two\r\nthree", "/deep/b c+%20.txt": "\ufefffour\n\n", "/empty.txt": ""}


@pytest.fixture
def folder(tmp_path):
    for path, body in FILES.items():
        target = tmp_path / path.lstrip("/")
        target.parent.mkdir(exist_ok=True)
        target.write_bytes(body.encode())
    return str(tmp_path)


def test_files_are_read_whole(spark, folder):
    assert {r.path: r.body for r in read_text_folder(spark, folder).collect()} == FILES


def test_listed_files_are_counted_or_reported(spark, folder):
    manifest = spark.createDataFrame(list(enumerate(FILES)), "file_id long, path string")
    got = count_text_folder(read_text_folder(spark, folder), manifest)
    assert sorted(tuple(r) for r in got.collect()) == [(0, "/a.txt", 2, 3), (1, "/deep/b c+%20.txt", 2, 2), (2, "/empty.txt", 0, 0)]
    with pytest.raises(Exception, match="listed but not read: /gone.txt"):
        count_text_folder(read_text_folder(spark, folder),
                          manifest.union(spark.createDataFrame([(9, "/gone.txt")], manifest.schema))).collect()
