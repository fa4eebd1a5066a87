"""Guitar inventory: replay the accepted commands of the request log onto the snapshot.

Commands apply in ``req_id`` order, but the replay never walks the log one
command at a time. A create's id is ``largest snapshot id + its rank among
creates`` (a gap-free numbering computed range by range of ``req_id``). Guitars
are never deleted, so a stock change applies exactly when its guitar was in the
snapshot or was created by an earlier request; the final stock is then a
grouped sum, and the stock as of any request is a running sum per guitar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.basic import one_per_key
from countwise.operators.ordered import chunk_of, running_totals, whole_table_totals
from countwise.operators.sinks import read_latest, write_table, write_version
from countwise.plans.request_jobs import guitar_commands
from countwise.session import run_dir
from countwise.sources.tables import GUITARS, read_table

# Snapshot rows sort before every logged command, and what never happened after it.
BEFORE_LOG, AFTER_LOG = -(1 << 62), 1 << 62
GUITAR_COLS = ["id", "make", "model", "quantity"]


def accepted(commands: DataFrame, *names: str) -> DataFrame:
    return commands.filter((F.col("status") == 200) & F.col("command").isin(*names))


def insert_with_ids(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """Accepted creates with gap-free ids continuing after the snapshot's largest id."""
    creates = accepted(commands, "create_guitar").select("req_id", "make", "model", "quantity")
    ranked = whole_table_totals(creates, order=[F.col("req_id")], position="_rank")
    base = guitars.agg(F.coalesce(F.max("id"), F.lit(-1)).cast("bigint")).scalar()
    return ranked.select("req_id", (base + F.col("_rank")).cast("bigint").alias("id"),
                         "make", "model", F.col("quantity").cast("bigint").alias("quantity"))


def known_guitars(guitars: DataFrame, created: DataFrame) -> DataFrame:
    """Every guitar that ever exists, with ``born`` (the creating request, NULL for the snapshot)."""
    return (guitars.select(*GUITAR_COLS, F.lit(None).cast("bigint").alias("born"))
            .unionByName(created.select(*GUITAR_COLS, F.col("req_id").alias("born"))))


def applied_deltas(commands: DataFrame, known: DataFrame) -> DataFrame:
    """Accepted stock changes whose guitar exists at that point: ``req_id, id, delta``."""
    deltas = accepted(commands, "add_quantity").select("req_id", "id", F.col("quantity").alias("delta"))
    return (deltas.join(known.select("id", "born"), "id")
            .filter(F.col("born").isNull() | (F.col("req_id") > F.col("born")))
            .select("req_id", "id", "delta"))


def adjust_quantity(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """Snapshot guitars with the sum of the deltas naming them; unknown ids ignored, creates not applied."""
    deltas = accepted(commands, "add_quantity").groupBy("id").agg(F.sum("quantity").alias("_d"))
    return (guitars.join(deltas, "id", "left")
            .select("id", "make", "model",
                    (F.col("quantity") + F.coalesce(F.col("_d"), F.lit(0))).cast("bigint").alias("quantity")))


def _after_log(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """Every guitar after the log, with ``changed`` where the log created it or changed its stock."""
    created = insert_with_ids(guitars, commands)
    known = known_guitars(guitars, created)
    sums = applied_deltas(commands, known).groupBy("id").agg(F.sum("delta").alias("_d"))
    return known.join(sums, "id", "left").select(
        "id", "make", "model", (F.col("quantity") + F.coalesce(F.col("_d"), F.lit(0))).cast("bigint").alias("quantity"),
        (F.col("born").isNotNull() | F.col("_d").isNotNull()).alias("changed"))


def replay_inventory(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """The snapshot after every accepted create and stock change, in ``req_id`` order."""
    return _after_log(guitars, commands).drop("changed")


def changed_guitars(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """The rows of :func:`replay_inventory` that the log created or changed."""
    return _after_log(guitars, commands).filter("changed").drop("changed")


def stock_history(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """Stock right after each create and each applied stock change: ``req_id, id, quantity_after``."""
    created = insert_with_ids(guitars, commands)
    known = known_guitars(guitars, created)
    events = (created.select("req_id", "id", F.col("quantity").alias("v"))
              .unionByName(applied_deltas(commands, known).select("req_id", "id", F.col("delta").alias("v"))))
    running = running_totals(events, partition_by=["id"], levels=[(chunk_of("req_id"), True)],
                             order=[F.col("req_id")], sums=["v"])
    start = guitars.select("id", F.col("quantity").alias("_q0"))
    return (running.join(start, "id", "left")
            .select("req_id", "id",
                    (F.coalesce(F.col("_q0"), F.lit(0)) + F.col("v_running")).cast("bigint")
                    .alias("quantity_after")))


def lookup_guitars(guitars: DataFrame, commands: DataFrame) -> DataFrame:
    """Each accepted find with the guitar as it stood just before that request."""
    created = insert_with_ids(guitars, commands)
    known = known_guitars(guitars, created)
    finds = accepted(commands, "find_guitar").select("req_id", "id", F.lit(0).cast("bigint").alias("v"),
                                                     F.lit(True).alias("_find"))
    deltas = applied_deltas(commands, known).select("req_id", "id", F.col("delta").alias("v"),
                                                    F.lit(False).alias("_find"))
    running = running_totals(finds.unionByName(deltas), partition_by=["id"],
                             levels=[(chunk_of("req_id"), True)], order=[F.col("req_id")], sums=["v"])
    asked = running.filter("_find").join(known, "id", "left")
    found = F.col("make").isNotNull() & (F.col("born").isNull() | (F.col("born") < F.col("req_id")))
    return asked.select(
        "req_id", "id", found.alias("found"),
        F.when(found, F.col("make")).alias("make"), F.when(found, F.col("model")).alias("model"),
        F.when(found, F.col("quantity") + F.col("v_running")).cast("bigint").alias("quantity"))


def stockouts(guitars: DataFrame, commands: DataFrame, received: DataFrame) -> DataFrame:
    """Each stretch of the log in which a guitar's stock was 0 or less, and the lookups of it meanwhile.

    ``received`` gives ``received_at`` of each ``req_id``. A stretch begins where the stock
    falls to 0 or less and ends where it rises above, so only those requests and the lookups
    are put in order. What was out of stock in the snapshot has no first request.
    """
    now, added = F.col("quantity_after"), F.when(F.col("command") == "add_quantity", F.col("quantity"))
    moves = (stock_history(guitars, commands)
             .join(commands.select("req_id", "command", "quantity"), "req_id")
             .withColumn("was_out", F.coalesce(now - added <= 0, F.lit(False)))
             .filter((now <= 0) != F.col("was_out"))
             .join(received, "req_id")
             .select("id", "req_id", "received_at", F.when(now <= 0, "begin").otherwise("end").alias("event")))
    before = guitars.filter("quantity <= 0").select(
        "id", F.lit(BEFORE_LOG).alias("req_id"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit("begin").alias("event"))
    finds = accepted(commands, "find_guitar").select(
        "id", "req_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit("find").alias("event"))
    event = F.col("event")
    numbered = running_totals(
        moves.unionByName(before).unionByName(finds).withColumns(
            {"begun": (event == "begin").cast("int"), "ended": (event == "end").cast("int")}),
        partition_by=["id"], levels=[(chunk_of("req_id"), True)], order=[F.col("req_id")], sums=["begun", "ended"])
    out = F.col("begun_running") > F.col("ended_running")
    begin = (event == "begin") & (F.col("req_id") != BEFORE_LOG)
    return (numbered.filter(out | (event == "end"))
            .groupBy("id", F.col("begun_running").cast("bigint").alias("stockout"))
            .agg(F.max(F.when(begin, F.col("req_id"))).alias("from_req_id"),
                 F.max(F.when(event == "end", F.col("req_id"))).alias("to_req_id"),
                 F.max(F.when(begin, F.col("received_at"))).alias("started_at"),
                 F.max(F.when(event == "end", F.col("received_at"))).alias("ended_at"),
                 F.count_if(event == "find").alias("n_lookups")))


def stock_ageing(guitars: DataFrame, commands: DataFrame, received: DataFrame) -> DataFrame:
    """Every unit of stock from the delivery that brought it in to the request that took it out.

    The units that came in are numbered per guitar, and so are those that went out; equal
    numbers belong together. Each change covers a stretch of numbers. Where a stretch begins
    on either side, the latest delivery and the latest sale so far are the ones that meet
    there, and they do so until the first of the two ends. No unit gets a row of its own.
    ``received`` gives ``received_at`` of each ``req_id``.
    """
    created = insert_with_ids(guitars, commands)
    logged = (created.select("id", "req_id", "quantity")
              .unionByName(applied_deltas(commands, known_guitars(guitars, created)).withColumnRenamed("delta", "quantity"))
              .join(received, "req_id"))
    before = guitars.select("id", F.lit(BEFORE_LOG).alias("req_id"), "quantity",
                            F.lit(None).cast("timestamp").alias("received_at"))
    moves = logged.unionByName(before).filter("quantity <> 0").withColumns(
        {"came": F.greatest("quantity", F.lit(0)), "went": F.greatest(-F.col("quantity"), F.lit(0))})
    numbered = whole_table_totals(moves, partition_by=["id"], order=[F.col("id"), F.col("req_id")], sums=["came", "went"])
    came_in = F.col("quantity") > 0
    until = F.when(came_in, F.col("came_running")).otherwise(F.col("went_running"))
    stretch = F.struct("req_id", until.alias("until"), F.col("received_at").alias("at"))
    begins = numbered.select("id", (until - F.abs("quantity")).alias("start"), F.when(came_in, stretch).alias("source"),
                             F.when(~came_in, stretch).alias("target"))
    # Past the last unit of a side comes a stretch without end, which stands for nothing.
    nothing = F.struct(F.lit(AFTER_LOG).alias("req_id"), F.lit(AFTER_LOG).alias("until"),
                       F.lit(None).cast("timestamp").alias("at"))
    none = F.lit(None).cast(begins.schema["source"].dataType)
    totals = moves.groupBy("id").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    ends = totals.select("id", F.inline(F.array(
        F.struct(F.col("came").alias("start"), nothing.alias("source"), none.alias("target")),
        F.struct(F.col("went").alias("start"), none.alias("source"), nothing.alias("target")))))
    places = begins.unionByName(ends).groupBy("id", "start").agg(
        F.max("source").alias("source"), F.max("target").alias("target"))
    met = whole_table_totals(places, partition_by=["id"], order=[F.col("id"), F.col("start")], maxes=["source", "target"])
    source, target = F.col("source_running"), F.col("target_running")
    unsold, missing = target["req_id"] == AFTER_LOG, source["req_id"] == AFTER_LOG

    def request(side: Column) -> Column:
        return F.when(~side["req_id"].isin(BEFORE_LOG, AFTER_LOG), side["req_id"])

    return met.filter(~(unsold & missing)).select(
        "id", (F.col("start") + 1).alias("first_unit"),
        (F.least(source["until"], target["until"]) - F.col("start")).alias("units"),
        F.when(unsold, "in_stock").when(missing, "owed").otherwise("sold").alias("state"),
        request(source).alias("in_req_id"), request(target).alias("out_req_id"),
        source["at"].alias("in_at"), target["at"].alias("out_at"))


def stock_by_make(inventory: DataFrame) -> DataFrame:
    q = F.col("quantity")
    return inventory.groupBy("make").agg(
        F.count(F.lit(1)).alias("n_guitars"), F.sum(q).cast("bigint").alias("total_quantity"),
        F.count_if(q > 0).alias("n_in_stock"), F.count_if(q == 0).alias("n_out_of_stock"))


def routed_log(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """Route the request log once and keep it as a table of this run, so every branch of a replay reads it."""
    commands = guitar_commands(read_table(spark, tables, "http_requests"))
    return write_table(commands, f"{run_dir(spark, job)}/routed")


def _inputs(spark: SparkSession, tables: str, job: str = "guitar_replay") -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "guitars"), routed_log(spark, tables, job)


def run_guitar_inventory_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the log and write the next snapshot as a new version next to the quarantined requests."""
    guitars, commands = _inputs(spark, tables)
    out = run_dir(spark, "guitar_inventory_replay")
    write_table(commands.filter(F.col("status") != 200), f"{out}/quarantine")
    write_version(guitars, f"{out}/inventory", 0)
    previous = read_latest(spark, f"{out}/inventory", GUITARS)
    write_version(replay_inventory(previous, commands), f"{out}/inventory", 1)
    return read_latest(spark, f"{out}/inventory", GUITARS)


def run_insert_with_ids(spark: SparkSession, tables: str) -> DataFrame:
    return insert_with_ids(*_inputs(spark, tables))


def run_adjust_quantity(spark: SparkSession, tables: str) -> DataFrame:
    return adjust_quantity(*_inputs(spark, tables))


def run_guitar_stock_history(spark: SparkSession, tables: str) -> DataFrame:
    return stock_history(*_inputs(spark, tables))


def run_lookup_guitars(spark: SparkSession, tables: str) -> DataFrame:
    return lookup_guitars(*_inputs(spark, tables))


def _received(spark: SparkSession, tables: str) -> DataFrame:
    return one_per_key(read_table(spark, tables, "http_requests"), ["req_id"], "received_at")


def run_guitar_stockouts(spark: SparkSession, tables: str) -> DataFrame:
    return stockouts(*_inputs(spark, tables), _received(spark, tables))


def run_guitar_stock_ageing(spark: SparkSession, tables: str) -> DataFrame:
    return stock_ageing(*_inputs(spark, tables), _received(spark, tables))


def _replayed(spark: SparkSession, tables: str) -> DataFrame:
    return replay_inventory(*_inputs(spark, tables))


def run_list_guitars(spark: SparkSession, tables: str) -> DataFrame:
    return _replayed(spark, tables).select("make", "model", "quantity")


def run_guitars_in_stock(spark: SparkSession, tables: str) -> DataFrame:
    return _replayed(spark, tables).filter(F.col("quantity") > 0).select("make", "model", "quantity")


def run_guitars_out_of_stock(spark: SparkSession, tables: str) -> DataFrame:
    return _replayed(spark, tables).filter(F.col("quantity") == 0).select("make", "model", "quantity")


def run_stock_by_make(spark: SparkSession, tables: str) -> DataFrame:
    return stock_by_make(_replayed(spark, tables))
