"""Sessions: runs of rows of one key whose successive times are at most a gap apart.

Rows are first added up per key and time bucket as wide as the gap. Rows of one bucket
are always less than the gap apart, so they share a session, and only buckets need to be
put in order. A key has one row per bucket however many rows fall into it, and late
rows just change the totals of their bucket, so a stream can keep the buckets current
without ever closing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_buckets(rows: DataFrame, key: str, time_col: str, value: str, gap_seconds: int) -> DataFrame:
    """``key``, ``bucket`` (its first microsecond), ``first`` and ``last`` time, and the sum ``total`` of ``value``."""
    us = F.unix_micros(time_col)
    return (rows.withColumn("bucket", us - F.pmod(us, F.lit(gap_seconds * 1_000_000)))
            .groupBy(key, "bucket")
            .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"),
                 F.sum(value).cast("bigint").alias("total")))


def sessions_of(buckets: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``total`` and ``cumulative``.

    A session ends ``gap_seconds`` after its last row. ``cumulative`` adds up this and
    the key's earlier sessions.
    """
    in_order = Window.partitionBy(key).orderBy("bucket")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.coalesce((quiet > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    numbered = buckets.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    sessions = numbered.groupBy(key, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last"), F.sum("total").alias("total"))
    return sessions.select(
        key, "session_start", (F.col("last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        "total", F.sum("total").over(Window.partitionBy(key).orderBy("session")).alias("cumulative"))
