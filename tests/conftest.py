import os
import sys
import tempfile

import duckdb
import pytest

from countwise.session import build_session

# request_model and this module are imported by name from the tests
sys.path.insert(0, os.path.dirname(__file__))


def data_dir(name: str) -> str:
    """Folder of one copy of the tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "countwise-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def norm(row) -> tuple:
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 6)
        elif hasattr(x, "tzinfo") and x.tzinfo is not None:
            x = x.replace(tzinfo=None)
        out.append(x)
    return tuple(out)


def rows(df) -> list[tuple]:
    return sorted((norm(r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((norm(r) for r in con.sql(sql).fetchall()), key=repr)
