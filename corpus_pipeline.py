"""A corpus pipeline: from raw documents to an encoded, de-duplicated mix of sources.

Each stage takes ``(spark, docs, tables)`` and returns what it keeps. Between stages
the documents are written as Parquet below ``spark.checkpoint.dir`` and read again, so
a stage never repeats the work of those before it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.language_id import fit_languages, identify_languages
from countwise.llm.piece_encoding import encode_pieces
from countwise.llm.simhash_dedup import near_duplicates
from countwise.llm.source_mixing import mix_sources, repeated
from countwise.llm.storage import stored
from countwise.llm.substring_dedup import remove_repeated_passages
from countwise.llm.words import text_words

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that have no letter or are unlike every language of the corpus."""
    docs = docs.select(COLUMNS)
    return identify_languages(docs, fit_languages(docs)).filter(~F.col("lang_rejected")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of it.

    Rows that share an id but not a group stand for their own groups. Rows without an id
    all stay: no other row can stand for them.
    """
    docs = docs.select(COLUMNS)
    named = docs.filter("doc_id is not null").withColumn("text_key", F.xxhash64("text"))
    groups = near_duplicates(named, shingle_words=4, distance=4, carried=["text_key"])
    kept = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
    return (named.join(kept, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).select(COLUMNS)
            .union(docs.filter("doc_id is null")))


def remove_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document has; drop documents left without words."""
    cut = remove_repeated_passages(docs.select(COLUMNS)).filter("kept_text != ''")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    sized = docs.select(*COLUMNS, F.size(text_words(F.col("text"))).cast("long").alias("size"))
    return repeated(mix_sources(sized)).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document of the mix, by the vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs.select(COLUMNS), model).select(
        "doc_id", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-passage removal", remove_repeats),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
