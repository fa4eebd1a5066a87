"""Writing results: plain tables and versioned snapshots.

Outputs are parquet folders. A snapshot table is a folder of versions
``v=<n>``; a new version is always written from an older one into a new folder,
so the version being read is never overwritten, and writing version ``n`` again
(a retried batch) replaces it with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as parquet (replacing an earlier write of the same run) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write snapshot ``version`` below ``root``; idempotent for a retried version."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions below ``root`` whose write completed (they hold a ``_SUCCESS`` marker).

    Lists through Hadoop's FileSystem, so ``root`` may be on any storage the
    cluster reads.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """How many bytes the files below ``path`` have, by the file system's own count."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(at).getLength()


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The newest committed snapshot below ``root``, or ``None`` if there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


class BatchResults:
    """Small results of each batch below ``root``, by name; a batch that comes again writes its own again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, version: int, df: DataFrame) -> DataFrame:
        path = write_version(df, f"{self.root}/{name}", version)
        return self.spark.read.schema(df.schema).parquet(path)

    def next_version(self, name: str) -> int:
        return max(committed_versions(self.spark, f"{self.root}/{name}"), default=-1) + 1

    def read(self, name: str, schema: StructType, version: int | None = None, before: int | None = None) -> DataFrame:
        """One version, those ``before`` another, or all of them together; empty if there is none."""
        chosen = [v for v in committed_versions(self.spark, f"{self.root}/{name}")
                  if version in (None, v) and (before is None or v < before)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[version_path(f"{self.root}/{name}", v) for v in chosen])
