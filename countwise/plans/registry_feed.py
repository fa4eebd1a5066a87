"""Daily changes of the player registry, for copies elsewhere that follow it.

A copy that applies the rows of each day in turn equals the registry after that day. The
registry itself is kept as one version a day, of which only the changed rows are written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.timefn import day_of
from countwise.operators.keyed_table import KeyedTable
from countwise.operators.sinks import write_table
from countwise.plans.registry_jobs import changes, routed_log
from countwise.session import run_dir
from countwise.sources.tables import PLAYERS, read_table

DAILY_CHANGES = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("nickname", T.StringType()), T.StructField("change", T.StringType()),
    T.StructField("character_class", T.StringType()), T.StructField("level", T.IntegerType())])
_FIRST_DAY = date(1970, 1, 1)


def with_log_day(requests: DataFrame, log: DataFrame) -> DataFrame:
    """``requests`` with the ``day`` on which each was logged: the latest date of the log up to that request.

    A day has begun once any request carries its date, so the first request of each date is
    all that has to be known of the log (one row a date), and nothing has to be put in order.
    """
    begun = log.groupBy(day_of("received_at").alias("day")).agg(F.min("req_id").alias("first")).collect()
    reached = F.array(*[F.when(F.col("req_id") >= row.first, F.lit(row.day)) for row in begun]).cast("array<date>")
    return requests.withColumn("day", F.array_max(reached))


def daily_changes(players: DataFrame, logged: DataFrame) -> DataFrame:
    """What differs at the end of each day from its beginning; ``players`` is the registry before the first.

    ``logged`` are the accepted changes, each with a ``day`` that never falls as ``req_id``
    rises. Each nickname is reduced to its last state of each day before days are compared, so
    a nickname that most requests name has no more rows than there are days.
    """
    states = logged.groupBy("nickname", "day").agg(F.max_by("state", "req_id").alias("state"))
    named = states.select("nickname").distinct()
    start = players.join(named, "nickname", "left_semi").select(
        "nickname", F.lit(None).cast("date").alias("day"),
        F.struct(F.lit(True).alias("present"), "character_class", "level").alias("state"))
    in_order = Window.partitionBy("nickname").orderBy(F.col("day").asc_nulls_first())
    compared = start.unionByName(states).withColumn("before", F.lag("state").over(in_order))
    was, now = F.coalesce("before.present", F.lit(False)), F.col("state.present")
    change = (F.when(now & ~was, "added").when(was & ~now, "removed")
              .when(now & ~F.col("state").eqNullSafe(F.col("before")), "changed"))
    return (compared.filter("day is not null").withColumn("change", change).filter("change is not null")
            .select("day", "nickname", "change", "state.character_class", "state.level"))


class RegistryFeed:
    """The registry below ``root`` as of the end of each published day, and the changes of those days."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._registry = KeyedTable(spark, f"{self.root}/registry", PLAYERS, ["nickname"])

    def begin(self, players: DataFrame) -> None:
        """Store the registry before the first day, unless an earlier run did."""
        self._registry.begin(players)

    def publish(self, logged: DataFrame) -> DataFrame:
        """Publish the days of ``logged``, which holds all accepted changes of each; returns what they change.

        Days come in order. The last call may be repeated, after a failure or with more
        requests: it starts from the registry before its first day, and writes the same versions.
        """
        days = [row.day for row in logged.select("day").distinct().sort("day").collect()]
        if not days:
            return self.spark.createDataFrame([], DAILY_CHANGES)
        found = write_table(daily_changes(self._registry.read(_version(days[0])), logged),
                            f"{self.root}/changes/from={days[0]}", ["day"])
        for day in days:
            self._registry.upsert(found.filter(F.col("day") == day).withColumn("kept", F.col("change") != "removed"),
                                  _version(day), "kept")
        return found.select(DAILY_CHANGES.names)

    def registry(self, day: date | None = None) -> DataFrame:
        """The registry at the end of ``day``, or of the last day published."""
        return self._registry.read(_version(day) + 1 if day else None)


def _version(day: date) -> int:
    return (day - _FIRST_DAY).days


def run_registry_daily_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every day of the request log."""
    feed = RegistryFeed(spark, run_dir(spark, "registry_daily_changes"))
    feed.begin(read_table(spark, tables, "players"))
    logged = changes(routed_log(spark, tables, "registry_daily_changes"))
    return feed.publish(with_log_day(logged, read_table(spark, tables, "http_requests")))
