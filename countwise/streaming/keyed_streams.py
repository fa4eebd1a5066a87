"""The two keyed stores kept current under a stream of logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.keyed_table import KeyedTable
from countwise.operators.sinks import committed_versions, version_path, write_version
from countwise.plans.inventory_jobs import accepted, changed_guitars
from countwise.plans.registry_jobs import changes
from countwise.plans.request_jobs import GUITAR_HOST, guitar_commands, routed_player_rows
from countwise.session import run_dir
from countwise.sources.tables import GUITARS, PLAYERS, read_table, read_table_stream
from countwise.streaming.runner import drain, upsert_per_batch


def stream_player_registry(spark: SparkSession, players: DataFrame, log: DataFrame,
                           state: str) -> DataFrame:
    """Registry kept current by a streaming ``max_by`` per nickname over its commands.

    The state is one row per nickname, its latest command, removes included, so a
    replayed or late older add compares lower on ``req_id`` and cannot revive a
    newer remove. Each batch writes the nicknames it changed, removed ones included.
    """
    latest_change = (changes(routed_player_rows(log)).groupBy("nickname")
                     .agg(F.max_by("state", "req_id").alias("s"))
                     .select("nickname", F.col("s.present").alias("present"),
                             F.col("s.character_class").alias("character_class"),
                             F.col("s.level").alias("level")))
    registry = KeyedTable(spark, f"{state}/registry", PLAYERS, ["nickname"])
    registry.begin(players)
    drain(latest_change.writeStream.outputMode("update").foreachBatch(upsert_per_batch(registry, "present")),
          f"{state}/checkpoint")
    return registry.read()


def run_stream_player_registry(spark: SparkSession, tables: str) -> DataFrame:
    return stream_player_registry(spark, read_table(spark, tables, "players"),
                                  read_table_stream(spark, tables, "http_requests"),
                                  run_dir(spark, "stream_player_registry"))


# Every request comes after the first version and before the end of an empty batch.
BEFORE_ALL, AFTER_ALL = -(1 << 63), (1 << 63) - 1


class InventoryVersions:
    """The inventory below ``root`` after every batch, right in any order of arrival.

    Batch ``n`` writes its commands, the guitars that they change, and a mark: its lowest
    request and the highest one of all so far. If a batch holds requests from before the
    highest, it starts from the last version that has none of the requests to be applied
    after it, and replays the kept commands from there. A retried batch writes the same again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inventory = KeyedTable(spark, f"{self.root}/inventory", GUITARS, ["id"])

    def begin(self, guitars: DataFrame) -> None:
        """Write the starting inventory, unless an earlier run did."""
        self.inventory.begin(guitars)
        if not committed_versions(self.spark, f"{self.root}/marks"):
            self._mark(0, AFTER_ALL, BEFORE_ALL)

    def _mark(self, version: int, lowest: int, highest: int) -> None:
        mark = self.spark.createDataFrame([(lowest, highest)], "lowest long, highest long")
        write_version(mark.coalesce(1), f"{self.root}/marks", version)

    def _marked(self, version: int) -> tuple[int, int]:
        return tuple(self.spark.read.parquet(version_path(f"{self.root}/marks", version)).first())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        commands = accepted(guitar_commands(batch), "create_guitar", "add_quantity")
        write_version(commands, f"{self.root}/commands", batch_id)
        kept = self.spark.read.schema(commands.schema)
        span = kept.parquet(version_path(f"{self.root}/commands", batch_id)).agg(
            F.coalesce(F.min("req_id"), F.lit(AFTER_ALL)), F.coalesce(F.max("req_id"), F.lit(BEFORE_ALL))).first()
        start, low = batch_id, span[0]
        lowest, highest = newest = self._marked(start)
        while highest >= low:
            start, low = start - 1, min(low, lowest)
            lowest, highest = self._marked(start)
        replayed = kept.parquet(*[version_path(f"{self.root}/commands", n) for n in range(start, batch_id + 1)])
        # All guitars created since that version are among the changed ones, so none keeps an id it had meanwhile.
        self.inventory.upsert(changed_guitars(self.inventory.read(start), replayed), batch_id)
        self._mark(batch_id + 1, span[0], max(span[1], newest[1]))


def stream_guitar_inventory(spark: SparkSession, guitars: DataFrame, log: DataFrame,
                            state: str) -> DataFrame:
    """Inventory kept current batch by batch.

    Requests are de-duplicated on ``req_id`` across batches (a create must not
    run twice) and apply in ``req_id`` order, whatever order they arrive in.
    """
    versions = InventoryVersions(spark, state)
    versions.begin(guitars)
    requests = log.filter(F.col("host") == GUITAR_HOST).dropDuplicates(["req_id"])
    drain(requests.writeStream.foreachBatch(versions.apply), f"{state}/checkpoint")
    return versions.inventory.read()


def run_stream_guitar_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return stream_guitar_inventory(spark, read_table(spark, tables, "guitars"),
                                   read_table_stream(spark, tables, "http_requests"),
                                   run_dir(spark, "stream_guitar_inventory"))
