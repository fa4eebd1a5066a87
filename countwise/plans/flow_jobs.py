"""Element-stream jobs over ``ticks``: map, take, fold, reduce, first, last, sort and recode.

A stream is the rows of one ``stream_id`` in ascending ``seq``; rows equal in
``(stream_id, seq)`` are repeated deliveries of one element. All per-stream
results are built from aggregates that combine partially before the shuffle
(``sum``, ``min_by``, ``max_by``) or from a window with a row limit that Spark
applies before the shuffle, so a stream holding a large share of the rows does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import records as rc
from countwise.operators.basic import first_per_group, one_per_key
from countwise.operators.ordered import chunk_of, running_totals, whole_table_totals
from countwise.sources.tables import read_table

ELEMENT_KEY = ["stream_id", "seq"]
DISTINCT_TICKS_SQL = "(SELECT DISTINCT stream_id, seq, x FROM ticks)"


def elements(ticks: DataFrame) -> DataFrame:
    """One row per element: ``stream_id, seq, x``."""
    return one_per_key(ticks, ELEMENT_KEY, "x")


def map_values(ticks: DataFrame, *fns) -> DataFrame:
    """Apply element-wise functions in turn (default ``x + 1``); the result is ``y``."""
    chain = fns or (lambda x: x + 1,)
    y: Column = F.col("x")
    for fn in chain:
        y = fn(y)
    return elements(ticks).select("stream_id", "seq", y.cast("bigint").alias("y"))


MAP_VALUES_SQL = f"SELECT stream_id, seq, x + 1 AS y FROM {DISTINCT_TICKS_SQL}"


def run_map_values(spark: SparkSession, tables: str) -> DataFrame:
    return map_values(read_table(spark, tables, "ticks"))


def take_first(ticks: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` elements of each stream."""
    return first_per_group(elements(ticks), ["stream_id"], [F.col("seq")], n)


TAKE_FIRST_SQL = f"""
SELECT stream_id, seq, x FROM {DISTINCT_TICKS_SQL}
QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY seq) <= 5
"""


def run_take_first(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return take_first(read_table(spark, tables, "ticks"), n)


def double_and_take(ticks: DataFrame, n: int = 5) -> DataFrame:
    """Double every element, then keep the first ``n`` of each stream (a map chained into a take)."""
    doubled = elements(ticks).select("stream_id", "seq", (F.col("x") * 2).alias("y"))
    return first_per_group(doubled, ["stream_id"], [F.col("seq")], n)


DOUBLE_AND_TAKE_SQL = f"""
SELECT stream_id, seq, 2 * x AS y FROM {DISTINCT_TICKS_SQL}
QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY seq) <= 5
"""


def run_double_and_take(spark: SparkSession, tables: str) -> DataFrame:
    return double_and_take(read_table(spark, tables, "ticks"))


def fold_sum(ticks: DataFrame, seed: int = 0) -> DataFrame:
    """Per stream: ``seed`` plus the sum of its elements."""
    return elements(ticks).groupBy("stream_id").agg(
        (F.lit(seed).cast("bigint") + F.coalesce(F.sum("x"), F.lit(0))).cast("bigint").alias("total"))


FOLD_SUM_SQL = f"SELECT stream_id, sum(x)::BIGINT AS total FROM {DISTINCT_TICKS_SQL} GROUP BY stream_id"


def run_fold_sum(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    return fold_sum(read_table(spark, tables, "ticks"), seed)


def reduce_sum(ticks: DataFrame) -> DataFrame:
    """Sum of all elements with no seed; null when there are none."""
    return elements(ticks).agg(F.sum("x").cast("bigint").alias("total"))


REDUCE_SUM_SQL = f"SELECT sum(x)::BIGINT AS total FROM {DISTINCT_TICKS_SQL}"


def run_reduce_sum(spark: SparkSession, tables: str) -> DataFrame:
    return reduce_sum(read_table(spark, tables, "ticks"))


def _edge_value(ticks: DataFrame, pick) -> DataFrame:
    best = pick(F.struct("seq", "x"), F.col("seq"))
    return (ticks.groupBy("stream_id").agg(best.alias("_e"))
            .select("stream_id", F.col("_e.seq").alias("seq"), F.col("_e.x").alias("x")))


def first_value(ticks: DataFrame) -> DataFrame:
    """Each stream's element with the smallest ``seq``."""
    return _edge_value(ticks, F.min_by)


def last_value(ticks: DataFrame) -> DataFrame:
    """Each stream's element with the largest ``seq``."""
    return _edge_value(ticks, F.max_by)


FIRST_VALUE_SQL = f"""
SELECT stream_id, min(seq) AS seq, arg_min(x, seq) AS x FROM {DISTINCT_TICKS_SQL} GROUP BY stream_id
"""
LAST_VALUE_SQL = f"""
SELECT stream_id, max(seq) AS seq, arg_max(x, seq) AS x FROM {DISTINCT_TICKS_SQL} GROUP BY stream_id
"""


def run_first_value(spark: SparkSession, tables: str) -> DataFrame:
    return first_value(read_table(spark, tables, "ticks"))


def run_last_value(spark: SparkSession, tables: str) -> DataFrame:
    return last_value(read_table(spark, tables, "ticks"))


def sort_descending(ticks: DataFrame) -> DataFrame:
    """Every element with its 1-based position in ``x`` descending, then ``stream_id``, ``seq``.

    The position is a global rank. Rows are dealt into ranges of the whole order, so no
    task ranks more than one range, even when one value or stream dominates.
    """
    out = whole_table_totals(elements(ticks), order=[F.col("x").desc(), F.col("stream_id"), F.col("seq")],
                             position="position")
    return out.select(F.col("position").cast("bigint").alias("position"), "stream_id", "seq", "x")


SORT_DESCENDING_SQL = f"""
SELECT (row_number() OVER (ORDER BY x DESC, stream_id, seq))::BIGINT AS position, stream_id, seq, x
FROM {DISTINCT_TICKS_SQL}
"""


def run_sort_descending(spark: SparkSession, tables: str) -> DataFrame:
    return sort_descending(read_table(spark, tables, "ticks"))


# Listed values and their codes, with the code for every other value.
RECODE_TABLE = {1: 42, 2: 65}
RECODE_DEFAULT = 999


def recode(col: Column, table: dict[int, int] = RECODE_TABLE, default: int = RECODE_DEFAULT) -> Column:
    """Map listed values to their codes, and everything else to ``default``."""
    expr = None
    for value, code in table.items():
        expr = (F.when(col == value, F.lit(code)) if expr is None
                else expr.when(col == value, F.lit(code)))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def recode_values(ticks: DataFrame) -> DataFrame:
    return elements(ticks).select("stream_id", "seq", recode(F.col("x")).alias("code"))


RECODE_VALUES_SQL = f"""
SELECT stream_id, seq, (CASE WHEN x = 1 THEN 42 WHEN x = 2 THEN 65 ELSE 999 END)::INTEGER AS code
FROM {DISTINCT_TICKS_SQL}
"""


def run_recode_values(spark: SparkSession, tables: str) -> DataFrame:
    return recode_values(read_table(spark, tables, "ticks"))


def approx_median_per_stream(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each stream (rank error at most ``1/accuracy`` of its size)."""
    return elements(ticks).groupBy("stream_id").agg(
        F.percentile_approx("x", 0.5, accuracy).cast("bigint").alias("median"))


def run_approx_median_per_stream(spark: SparkSession, tables: str) -> DataFrame:
    return approx_median_per_stream(read_table(spark, tables, "ticks"))


def sequence_numbers(spark: SparkSession, count: Column, source: DataFrame) -> DataFrame:
    """Integers 1..n where ``n`` is the aggregate ``count`` over ``source`` (none when 0)."""
    n = source.agg(count.alias("n")).first()["n"] or 0
    return spark.range(1, n + 1).select(F.col("id").alias("value"))


def run_sequence_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """1..n for n the number of distinct alerts in ``pager_events``."""
    events = read_table(spark, tables, "pager_events")
    return sequence_numbers(spark, F.count_distinct("event_id"), events)


SEQUENCE_NUMBERS_SQL = """
SELECT unnest(generate_series(1, n))::BIGINT AS value
FROM (SELECT count(DISTINCT event_id) AS n FROM pager_events)
"""


# Prefix of the echo reply to a string message.
ECHO_PREFIX = "send back "


def transform_by_type(messages: DataFrame) -> DataFrame:
    """Replies to untyped messages: an integer is doubled, a string echoed after a prefix, anything else unanswered.

    The payload must be exactly one JSON value; an integer whose double does not
    fit BIGINT, a decimal, an object, an array, a boolean, null, '' or broken
    text gets no reply.
    """
    parsed = messages.select("msg_id", rc.parse_json_value(F.col("payload")).alias("_v"))
    kind = rc.json_type(F.col("_v"))
    doubled = F.try_multiply(rc.as_long(F.col("_v")), F.lit(2).cast("bigint"))
    reply = (F.when(kind == "BIGINT", doubled.cast("string"))
             .when(kind == "STRING", F.concat(F.lit(ECHO_PREFIX), rc.as_string(F.col("_v")))))
    return parsed.select("msg_id", reply.alias("reply")).filter(F.col("reply").isNotNull())


def run_transform_by_type(spark: SparkSession, tables: str) -> DataFrame:
    return transform_by_type(read_table(spark, tables, "actor_messages"))
