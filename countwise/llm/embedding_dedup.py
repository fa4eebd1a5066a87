"""Near-duplicate embeddings through balanced binary codes.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates make a good binary code. Several hash tables each look at other bits of
the codes, and vectors that share a bucket in any table are compared by the cosine of
the original vectors. How many tables there are, and how many bits each looks at,
follows from the number of vectors, how close they lie to their centre, and the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.buckets import compare_in_buckets
from countwise.llm.components import connected_components, smallest_in_component
from countwise.llm.storage import stored

_FOUND = pa.schema([("member", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])
# Putting a vector into one more table takes about as long as comparing it with this many others.
_ROW_COST = 256


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation that brings ``vectors`` close to the corners of a cube (iterative quantisation)."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.where(vectors @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ corners)
        rotation = left @ right
    return rotation


def table_plan(spread: np.ndarray, vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """Bits a table looks at, and how many tables find pairs of just ``similarity`` with chance ``recall``.

    ``spread`` has the squared distances of some unit vectors from the centre. Codes are
    taken as seen from there, where the closer two vectors lie, the wider is their angle.
    Of the plans that reach ``recall``, the one with the least work is taken; with 0 bits,
    all vectors are compared.
    """
    cosines = np.clip(1 - (1 - similarity) / np.maximum(spread, 1e-12), -1, 1)
    same_bit = 1 - np.arccos(cosines) / math.pi
    plan, least = (0, 1), _ROW_COST + vectors
    for bits in range(1, max(vectors, 2).bit_length()):
        missed, tables, row = 1 - same_bit ** bits, 1, _ROW_COST + vectors / (1 << bits)
        while tables * row < least and np.mean(missed ** tables) > 1 - recall:
            tables += 1 + tables // 32
        if tables * row < least:
            plan, least = (bits, tables), tables * row
    return plan


def _floats(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _linker(similarity: float):
    """Counts links within buckets, each in the first table that has both vectors in one bucket."""

    def compare(table: pa.Table, starts: np.ndarray) -> pa.Table:
        table = table.combine_chunks()
        nodes, copies, sides = (table[c].to_numpy() for c in ("node", "copies", "side"))
        number = table["table_no"].to_numpy()
        vectors = _floats(table["unit"].combine_chunks())
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int32).reshape(len(nodes), -1)
        links, roots = np.zeros(len(nodes), np.int64), nodes.copy()
        for start, end in zip(starts, np.append(starts[1:], len(nodes))):
            own = slice(start, end)
            near = vectors[own] @ vectors[own].T >= similarity
            np.fill_diagonal(near, False)
            if sides[own].any():
                near &= sides[own][:, None] != sides[own][None, :]
            a, b = np.nonzero(near)
            if not len(a):
                continue
            new = ~(keys[own][a, : number[start]] == keys[own][b, : number[start]]).any(axis=1)
            links[own] = np.bincount(a[new], copies[own][b[new]], minlength=end - start).astype(np.int64)
            label = np.arange(end - start)
            while True:  # each takes the smallest label among its links until none changes
                lower = label.copy()
                np.minimum.at(lower, a, label[b])
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            roots[own] = nodes[own][label]
        some = (links > 0) | (roots != nodes)
        return pa.Table.from_arrays([pa.array(x[some]) for x in (nodes, links, roots)], schema=_FOUND)

    return compare


def _links(nodes: DataFrame, width: int, count: int, similarity: float, recall: float, sample: int) -> DataFrame:
    """What is linked among ``nodes``, which are ``count`` vectors of length ``width``."""
    chosen = nodes.filter(F.pmod("node", F.lit(1 << 30)) * (count / (1 << 30)) < sample).orderBy("node")
    learned = _floats(chosen.select("embedding").toArrow()["embedding"].combine_chunks())
    learned /= np.linalg.norm(learned, axis=1, keepdims=True)
    centre = learned.mean(axis=0)
    learned -= centre
    bits, tables = table_plan((learned ** 2).sum(axis=1), count, similarity, recall)
    rotations = np.hstack([learn_rotation(learned, seed) for seed in range(max(1, -(-bits * tables // width)))])
    powers = 1 << np.arange(bits, dtype=np.int64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _floats(batch["embedding"])
            units = found / np.linalg.norm(found, axis=1, keepdims=True)
            codes = ((units - centre) @ rotations >= 0)[:, : bits * tables].reshape(len(units), tables, bits)
            keys = codes @ powers
            packed = pa.array([k.tobytes() for k in keys.astype(np.int32)], pa.binary())
            unit = pa.FixedSizeListArray.from_arrays(pa.array(units.ravel()), width).cast(pa.list_(pa.float64()))
            for number in range(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, number] * tables + number), pa.array(np.full(len(keys), number, np.int32)),
                     batch["node"], batch["copies"], packed, unit],
                    names=["bucket", "table_no", "node", "copies", "keys", "unit"])

    indexed = nodes.select("node", "copies", "embedding").mapInArrow(
        index, "bucket long, table_no int, node long, copies long, keys binary, unit array<double>")
    return compare_in_buckets(indexed, _linker(similarity), _FOUND)


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.98,
                           sample: int = 10_000) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows found with a cosine of at least ``similarity``;
    ``component_id`` is the smallest ``vec_id`` reachable through links. Equal
    vectors are compared once, as one node, and count as many links as there are.
    Vectors that are null or zero, or hold a null or a number that isn't finite, link
    with nothing, and others only with vectors of their length. Rotations are learned
    from about ``sample`` vectors of each length; all vectors are indexed and compared.
    """
    value = F.col("embedding")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(
        value, lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "distinct_vectors")
    lengths = nodes.groupBy(F.size("embedding").alias("n")).count().filter("count > 1").orderBy("n").collect()
    parts = [_links(nodes.filter(F.size("embedding") == width), width, count, similarity, recall, sample)
             for width, count in lengths]
    nothing = nodes.sparkSession.createDataFrame([], "member long, links long, root long")
    found = stored(reduce(DataFrame.union, parts or [nothing]), "vector_links")
    links = found.groupBy("member").agg(F.sum("links").alias("links")).withColumnRenamed("member", "node")
    members = connected_components(found.select("member", "root"))
    nodes = smallest_in_component(nodes.select("node", "copies", "first_id").join(links, "node", "left"), members,
                                  "first_id", "component_id")
    nodes = nodes.select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(nodes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and group of every embedding; one of each group is kept."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return near_duplicate_vectors(vectors).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
