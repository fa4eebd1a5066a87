"""Running stream jobs to the end of their input and keeping their results as table versions.

Every stream job has a checkpoint folder (the streaming engine's offsets and
state) and an output folder, both below the shared folder, so a job can be
stopped and started again and pick up exactly where its last committed batch
ended. Results are written with ``foreachBatch``, small ones whole (``v=<batch_id>``)
and keyed tables as the rows that changed, so a replayed batch rewrites its own
version with the same content and never touches another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from countwise.operators.keyed_table import KeyedTable
from countwise.operators.sinks import read_latest, write_version


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now, however long it takes, then stop; raise if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def version_per_batch(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: batch ``n``'s complete result becomes version ``n``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)
    return sink


def upsert_per_batch(table: KeyedTable, present: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for update-mode results: batch ``n`` writes just the keys that it changed."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, present)
    return sink


def latest(spark: SparkSession, root: str, schema) -> DataFrame | None:
    return read_latest(spark, root, schema)
