"""Reading a folder of raw text files whole, one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_FILE = T.StructType([T.StructField("value", T.StringType())])


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, body)`` for every file below ``folder``; ``path`` is relative to it, starting with '/'.

    Files are read whole (``wholetext``), so line terminators, a leading U+FEFF
    and a missing final terminator survive exactly; each file is one task's
    worth of work, which suits many small files. An empty file has the body ''.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(base).toUri().getPath().rstrip("/")
    df = (spark.read.schema(WHOLE_FILE).option("recursiveFileLookup", "true")
          .text(folder, wholetext=True))

    def below_root(uri: Column) -> Column:
        absolute = F.regexp_extract(uri, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?(/.*)$", 1)
        decoded = F.url_decode(F.replace(absolute, F.lit("+"), F.lit("%2B")))
        return F.substr(decoded, F.lit(len(root) + 1)).alias("path")

    read = df.select(below_root(F.col("_metadata.file_path")), F.col("value").alias("body"))
    # Spark leaves out files of size 0, but lists them.
    listed = spark.createDataFrame([(f,) for f in df.inputFiles()], "uri string").select(below_root(F.col("uri")))
    return read.union(listed.join(read.select("path"), "path", "left_anti").withColumn("body", F.lit("")))
