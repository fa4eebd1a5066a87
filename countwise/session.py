"""Session helpers: building a session and locating the shared folder for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for hour buckets, AQE for runtime re-planning and
# skew splitting, and the RocksDB state store so streaming state can exceed memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "countwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the job defaults applied (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job outputs, stream checkpoints and lineage cuts all live below it, so they
    survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # A local session runs on one machine, so a fresh local folder is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/countwise/{job}/run-{uuid.uuid4().hex[:12]}"
