"""Player registry: apply accepted add and remove commands, by nickname, in ``req_id`` order.

The registry after the log is, for each nickname, whatever its latest command
says (an add's record, or nothing after a remove); nicknames never named keep
their snapshot row. That is one grouped ``max_by`` over snapshot and log, which
combines partially before the shuffle, so a nickname named by a large share of
the requests costs no more than any other. Lookups as of a request are an
as-of carry-forward per nickname, chunked by ``req_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.basic import top_k
from countwise.operators.ordered import carry_forward, chunk_of, running_totals
from countwise.operators.sinks import read_latest, write_table, write_version
from countwise.plans.request_jobs import player_commands
from countwise.session import run_dir
from countwise.sources.tables import PLAYERS, read_table

# Snapshot rows sort before every logged command.
SNAPSHOT_ORDER = -(1 << 62)
PLAYER_COLS = ["nickname", "character_class", "level"]


def changes(commands: DataFrame, adds: bool = True, removes: bool = True) -> DataFrame:
    """Accepted changes as ``nickname, req_id, state`` where ``state`` is ``(present, class, level)``."""
    names = (["add_player"] if adds else []) + (["remove_player"] if removes else [])
    c = commands.filter((F.col("status") == 200) & F.col("command").isin(*names))
    present = F.col("command") == "add_player"
    return c.select("nickname", "req_id",
                    F.struct(present.alias("present"),
                             F.when(present, F.col("character_class")).alias("character_class"),
                             F.when(present, F.col("level")).alias("level")).alias("state"))


def snapshot_states(players: DataFrame) -> DataFrame:
    return players.select("nickname", F.lit(SNAPSHOT_ORDER).cast("bigint").alias("req_id"),
                          F.struct(F.lit(True).alias("present"), "character_class", "level").alias("state"))


def apply_changes(players: DataFrame, log: DataFrame) -> DataFrame:
    """Latest state per nickname over snapshot and change log; removed nicknames are dropped."""
    merged = snapshot_states(players).unionByName(log)
    last = merged.groupBy("nickname").agg(F.max_by("state", "req_id").alias("s"))
    return last.filter("s.present").select("nickname", "s.character_class", "s.level")


def replay_registry(players: DataFrame, commands: DataFrame) -> DataFrame:
    return apply_changes(players, changes(commands))


def upsert_by_key(players: DataFrame, commands: DataFrame) -> DataFrame:
    """Snapshot with each nickname replaced by its latest add; removes ignored."""
    return apply_changes(players, changes(commands, removes=False))


def delete_by_key(players: DataFrame, commands: DataFrame) -> DataFrame:
    """Snapshot rows whose nickname no remove names; the removes' other fields are ignored."""
    removed = changes(commands, adds=False).select("nickname").distinct()
    return players.join(removed, "nickname", "left_anti")


def lookup_players(players: DataFrame, commands: DataFrame) -> DataFrame:
    """Each accepted find with the player as registered just before that request."""
    finds = (commands.filter((F.col("status") == 200) & (F.col("command") == "find_player"))
             .select("nickname", "req_id",
                     F.lit(None).cast("struct<present:boolean,character_class:string,level:int>")
                     .alias("state"), F.lit(True).alias("_find")))
    known = snapshot_states(players).unionByName(changes(commands)).withColumn("_find", F.lit(False))
    asof = carry_forward(known.unionByName(finds), partition_by=["nickname"],
                         chunk=chunk_of("req_id"), order="req_id", value="state", out="_at")
    found = F.coalesce(F.col("_at.present"), F.lit(False))
    return asof.filter("_find").select(
        "req_id", "nickname", found.alias("found"),
        F.when(found, F.col("_at.character_class")).alias("character_class"),
        F.when(found, F.col("_at.level")).alias("level"))


def record_history(players: DataFrame, commands: DataFrame) -> DataFrame:
    """Every version of every player's record, with the requests that began and ended it.

    A version stands until the nickname's next change. Those without ``to_req_id`` are the
    registry after the log; any earlier registry is ``from_req_id <= r < to_req_id``.
    """
    steps = snapshot_states(players).unionByName(changes(commands)).withColumns(
        {"version": F.col("state.present").cast("int"), "back": -F.col("req_id")})
    chunk = chunk_of("req_id")
    numbered = running_totals(steps, partition_by=["nickname"], levels=[(chunk, True)], order=[F.col("req_id")],
                              sums=["version"])
    # Seen from the end of the log, the next change is the latest one so far.
    followed = running_totals(numbered, partition_by=["nickname"], levels=[(chunk, False)],
                              order=[F.col("req_id").desc()], maxes=["back"], exclusive=True)
    return followed.filter("state.present").select(
        "nickname", F.col("version_running").cast("bigint").alias("version"), "state.character_class", "state.level",
        F.when(F.col("req_id") != SNAPSHOT_ORDER, F.col("req_id")).alias("from_req_id"),
        (-F.col("back_running")).alias("to_req_id"))


def players_per_class(registry: DataFrame) -> DataFrame:
    return registry.groupBy("character_class").agg(
        F.count(F.lit(1)).alias("n_players"), F.avg("level").cast("double").alias("avg_level"))


def top_players_by_level(registry: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest levels, ties by nickname descending in code-point order."""
    ranked = top_k(registry, k, [F.col("level").desc(), F.col("nickname").desc()])
    return ranked.select("rank", *PLAYER_COLS)


def routed_log(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """Route the request log once and keep it as a table of this run, so every branch of a replay reads it."""
    commands = player_commands(read_table(spark, tables, "http_requests"))
    return write_table(commands, f"{run_dir(spark, job)}/routed")


def _inputs(spark: SparkSession, tables: str, job: str = "player_replay") -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "players"), routed_log(spark, tables, job)


def run_player_registry_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the log and write the next registry as a new version next to the quarantined requests."""
    players, commands = _inputs(spark, tables)
    out = run_dir(spark, "player_registry_replay")
    write_table(commands.filter(F.col("status") != 200), f"{out}/quarantine")
    write_version(players, f"{out}/registry", 0)
    previous = read_latest(spark, f"{out}/registry", PLAYERS)
    write_version(replay_registry(previous, commands), f"{out}/registry", 1)
    return read_latest(spark, f"{out}/registry", PLAYERS)


def _replayed(spark: SparkSession, tables: str) -> DataFrame:
    return replay_registry(*_inputs(spark, tables))


def run_list_players(spark: SparkSession, tables: str) -> DataFrame:
    return _replayed(spark, tables)


def run_upsert_by_key(spark: SparkSession, tables: str) -> DataFrame:
    return upsert_by_key(*_inputs(spark, tables))


def run_delete_by_key(spark: SparkSession, tables: str) -> DataFrame:
    return delete_by_key(*_inputs(spark, tables))


def run_lookup_players(spark: SparkSession, tables: str) -> DataFrame:
    return lookup_players(*_inputs(spark, tables))


def run_player_record_history(spark: SparkSession, tables: str) -> DataFrame:
    return record_history(*_inputs(spark, tables))


def run_players_by_class(spark: SparkSession, tables: str, character_class: str = "Warrior") -> DataFrame:
    return _replayed(spark, tables).filter(F.col("character_class") == character_class)


def run_players_per_class(spark: SparkSession, tables: str) -> DataFrame:
    return players_per_class(_replayed(spark, tables))


def run_top_players_by_level(spark: SparkSession, tables: str) -> DataFrame:
    return top_players_by_level(_replayed(spark, tables))
