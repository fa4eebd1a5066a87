"""The HTTP reply to every logged request, as the two services would have given it.

A reply is ``req_id``, ``status`` and ``body``. Finding a record returns it as JSON, or
404 if it isn't there at that time. A listing returns ``{"count", "last_change"}``: how
many records it has as of the request, and the request that last changed them. With
these a reader can take the list itself from the store's history, and the replies stay
as small as the log. All other replies have no body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import records as rc
from countwise.operators.ordered import carry_forward, chunk_of, whole_table_totals
from countwise.operators.sinks import write_table
from countwise.plans import inventory_jobs, registry_jobs
from countwise.session import run_dir
from countwise.sources.tables import read_table


def _listing(count: Column, last_change: Column) -> Column:
    return F.to_json(F.struct(count.cast("bigint").alias("count"), last_change.alias("last_change")),
                     {"ignoreNullFields": "false"})


def _replies(answered: DataFrame, listing: Column) -> DataFrame:
    """``answered`` has each request's command, and for finds ``found`` and ``record``."""
    find = (F.col("status") == 200) & F.col("command").isin("find_guitar", "find_player")
    missing = find & ~F.coalesce(F.col("found"), F.lit(False))
    return answered.select(
        "req_id", F.when(missing, 404).otherwise(F.col("status")).alias("status"),
        F.when(find & ~missing, F.col("record")).when(F.col("status") == 200, listing).alias("body"))


def guitar_responses(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """Replies of the inventory service; ``commands`` holds each request once."""
    after = inventory_jobs.stock_history(guitars, commands).select("req_id", F.col("quantity_after").alias("now"))
    found = inventory_jobs.lookup_guitars(guitars, commands).select(
        "req_id", "found", rc.guitar_json("make", "model", "quantity").alias("record"))
    added = F.when(F.col("command") == "add_quantity", F.col("now") - F.col("quantity"))
    stock = commands.join(after, "req_id", "left").withColumn("was", added)

    def change(now: Column, was: Column) -> Column:
        return F.coalesce(now.cast("int"), F.lit(0)) - F.coalesce(was.cast("int"), F.lit(0))

    now, was = F.col("now"), F.col("was")
    counted = whole_table_totals(
        stock.withColumns({"listed": change(now.isNotNull(), was.isNotNull()), "stocked": change(now > 0, was > 0),
                           "sold_out": change(now == 0, was == 0),
                           "changed": F.when(now.isNotNull(), F.col("req_id"))}),
        order=[F.col("req_id")],
        sums=["listed", "stocked", "sold_out"], maxes=["changed"])
    start = guitars.agg(F.count(F.lit(1)), F.count_if(F.col("quantity") > 0), F.count_if(F.col("quantity") == 0)).first()
    count = (F.when(F.col("command") == "list_guitars", F.col("listed_running") + start[0])
             .when(F.col("in_stock"), F.col("stocked_running") + start[1])
             .otherwise(F.col("sold_out_running") + start[2]))
    listing = F.when(F.col("command").isin("list_guitars", "stock_filter"), _listing(count, F.col("changed_running")))
    return _replies(counted.join(found, "req_id", "left"), listing)


def player_responses(players: DataFrame, commands: DataFrame) -> DataFrame:
    """Replies of the player service; ``commands`` holds each request once."""
    # A change stands just after its own question, which so gets the state before it.
    known = (registry_jobs.snapshot_states(players).unionByName(registry_jobs.changes(commands))
             .select("nickname", (F.col("req_id") * 2 + 1).alias("place"), "state",
                     F.lit(None).cast("bigint").alias("asked")))
    asked = commands.filter("status = 200 and command in ('find_player', 'add_player', 'remove_player')").select(
        "nickname", (F.col("req_id") * 2).alias("place"),
        F.lit(None).cast("struct<present:boolean,character_class:string,level:int>").alias("state"),
        F.col("req_id").alias("asked"))
    before = (carry_forward(known.unionByName(asked), partition_by=["nickname"], chunk=chunk_of("place"),
                            order="place", value="state", out="was")
              .filter("asked is not null").select(F.col("asked").alias("req_id"), "was"))
    answered = commands.join(before, "req_id", "left").withColumn(
        "found", F.coalesce(F.col("was.present"), F.lit(False)))

    # Who leaves and who joins, for all players and for each class; a listing asks with a change of 0.
    def step(character_class, by: Column) -> Column:
        return F.struct(F.col(character_class).alias("character_class"), by.alias("players"))

    ok, command = F.col("status") == 200, F.col("command")
    leaves = F.when(ok & command.isin("add_player", "remove_player") & F.col("found"), -1).otherwise(0)
    joins = F.when(ok & (command == "add_player"), 1).otherwise(0)
    steps = (answered.select("req_id", F.explode(F.array(step("was.character_class", leaves),
                                                         step("character_class", joins))).alias("step"))
             .select("req_id", "step.*").filter("players != 0"))
    snapshot = players.groupBy("character_class").agg(F.count(F.lit(1)).cast("int").alias("players"))
    every, one = F.lit("all"), F.concat(F.lit("class "), F.col("character_class"))
    moved = (steps.withColumn("changed", F.col("req_id"))
             .unionByName(snapshot.withColumn("req_id", F.lit(registry_jobs.SNAPSHOT_ORDER)), allowMissingColumns=True)
             .select("req_id", F.explode(F.array(every, one)).alias("scope"), "players", "changed")
             .groupBy("scope", "req_id").agg(F.sum("players").alias("players"), F.max("changed").alias("changed"),
                                             F.lit(False).alias("listing")))
    listings = commands.filter("status = 200 and command in ('list_players', 'players_by_class')").select(
        F.when(command == "list_players", every).otherwise(one).alias("scope"), "req_id",
        F.lit(0).cast("bigint").alias("players"), F.lit(None).cast("bigint").alias("changed"),
        F.lit(True).alias("listing"))
    counts = whole_table_totals(
        moved.unionByName(listings), partition_by=["scope"], order=[F.col("req_id"), F.col("listing")],
        sums=["players"], maxes=["changed"]).filter("listing")
    listed = counts.select("req_id", _listing(F.col("players_running"), F.col("changed_running")).alias("listing"))
    record = rc.player_json("nickname", "was.character_class", "was.level")
    return _replies(answered.withColumn("record", record).join(listed, "req_id", "left"), F.col("listing"))


def run_guitar_request_responses(spark: SparkSession, tables: str) -> DataFrame:
    commands = inventory_jobs.routed_log(spark, tables, "guitar_request_responses")
    return write_table(guitar_responses(read_table(spark, tables, "guitars"), commands),
                       f"{run_dir(spark, 'guitar_request_responses')}/replies")


def run_player_request_responses(spark: SparkSession, tables: str) -> DataFrame:
    commands = registry_jobs.routed_log(spark, tables, "player_request_responses")
    return write_table(player_responses(read_table(spark, tables, "players"), commands),
                       f"{run_dir(spark, 'player_request_responses')}/replies")
