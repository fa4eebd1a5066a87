"""Near-duplicate documents by SimHash, linked through balls of half the allowed distance.

Two fingerprints that differ in at most ``distance`` bits have a value in the middle
that is at most half of it away from each. The bits are cut into three parts: whatever
the differing bits are, one part can be left out so that at most half of them remain,
so each fingerprint emits every variant within a quarter of the distance of the other
two parts. Fingerprints that share a variant are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from countwise.llm.buckets import compare_in_buckets
from countwise.llm.components import connected_components, smallest_in_component
from countwise.llm.storage import stored
from countwise.llm.words import as_bytes

BITS = 64
PARTS = 3
_SLICE = 1 << 15
_LINKS = pa.schema([("high", pa.int64()), ("low", pa.int64())])


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``, A-Z taken as a-z; 0 for a text without words.

    Bit i is set if it is set in the XXH64 of more than half the shingles, repeats
    counted. A text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    hashed = xxhash.xxh64_intdigest
    values = np.fromiter(
        (hashed(joined[a:b], seed) for a, b in zip(starts[: len(words) - width + 1].tolist(),
                                                   ends[width - 1:].tolist())),
        np.uint64, len(words) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(values), _SLICE):
        octets = values[at: at + _SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(values), bitorder="little").view(np.uint64)[0])


def _variant_masks(distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each variant: the bits to flip, the bits to keep, and a mark in the part left out."""
    flips, keeps, marks = [], [], []
    edges = [BITS * i // PARTS for i in range(PARTS + 1)]
    for part in range(PARTS):
        left_out = sum(1 << b for b in range(edges[part], edges[part + 1]))
        kept = [b for b in range(BITS) if not left_out >> b & 1]
        # The part with the most differing bits is left out, so at most 2/3 of them stay.
        radius = -(-(distance - -(-distance // PARTS)) // 2)
        for n in range(radius + 1):
            for bits in combinations(kept, n):
                flips.append(sum(1 << b for b in bits))
                keeps.append((1 << BITS) - 1 - left_out)
                marks.append((part + 1) << edges[part])
    return tuple(np.array(x, np.uint64) for x in (flips, keeps, marks))


def _near(prints: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(prints ^ others) <= distance


def _linker(distance: int, short: int = 8):
    """Compares fingerprints within buckets; returns links that connect whatever is near."""

    def compare(table: pa.Table, starts: np.ndarray) -> pa.Table:
        signed = table["print"].to_numpy()
        prints, sides = signed.view(np.uint64), table["side"].to_numpy()
        sizes = np.diff(np.append(starts, len(prints)))
        group = np.repeat(np.arange(len(starts)), sizes)
        two_sided = np.add.reduceat(sides, starts) > 0
        brief = np.repeat((sizes <= short) & ~two_sided, sizes)
        high, low = [], []
        for step in range(1, short):
            same = (group[step:] == group[:-step]) & brief[step:]
            a = np.flatnonzero(same)
            a = a[_near(prints[a], prints[a + step], distance)]
            high.append(signed[a])
            low.append(signed[a + step])
        for g in np.flatnonzero((sizes > short) | two_sided):
            own = slice(starts[g], starts[g] + sizes[g])
            roots = _local_roots(prints[own], sides[own], distance)
            high.append(signed[own])
            low.append(signed[own][roots])
        links = np.unique(np.stack([np.concatenate(high), np.concatenate(low)]), axis=1)
        links = links[:, links[0] != links[1]]
        return pa.Table.from_arrays([pa.array(x) for x in links], schema=_LINKS)

    return compare


def _local_roots(prints: np.ndarray, sides: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first position of those it is connected with through near ones."""
    near = np.zeros((len(prints), len(prints)), bool)
    for i, value in enumerate(prints):
        near[i] = _near(prints, value, distance)
    if sides.any():
        near &= sides[:, None] != sides[None, :]
    np.fill_diagonal(near, True)
    roots = np.full(len(prints), -1)
    for i in range(len(prints)):
        if roots[i] < 0:
            reached = new = near[i]
            while new.any():
                grown = reached | near[new].any(axis=0)
                new, reached = grown & ~reached, grown
            roots[reached] = i
    return roots


def fingerprints(docs: DataFrame, shingle_words: int = 4, *carried: str) -> DataFrame:
    """``(doc_id, print)``, the fingerprint as a signed 64-bit integer, and ``carried`` columns; a null text has no words."""

    def batchwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64)), *[batch[c] for c in carried]],
                names=["doc_id", "print", *carried])

    schema = StructType([StructField("doc_id", LongType()), StructField("print", LongType()),
                         *[docs.schema[c] for c in carried]])
    return docs.select("doc_id", "text", *carried).mapInArrow(batchwise, schema)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                    carried: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, print, component_id, root)`` and ``carried`` columns for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable through links, and ``root`` the
    smallest fingerprint, which tells components apart even if ids repeat. Equal
    fingerprints stand for one node, however many documents share it. Rows without
    words have fingerprint 0 and are linked like any other. A null ``doc_id`` is never
    the smallest, unless its component has no other.
    """
    rows = stored(fingerprints(docs, shingle_words, *carried), "fingerprints")
    nodes = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    flips, keeps, marks = _variant_masks(distance)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch["print"].to_numpy()
            keys = (signed.view(np.uint64)[:, None] ^ flips) & keeps | marks
            for at in range(0, len(signed), 256):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at: at + 256].ravel().view(np.int64)),
                     pa.array(np.repeat(signed[at: at + 256], len(flips)))], names=["bucket", "print"])

    # Fingerprints are small but have many variants, so they are dealt to all tasks again.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    emitted = nodes.select("print").repartition(tasks).mapInArrow(variants, "bucket bigint, print bigint")
    links = compare_in_buckets(emitted, _linker(distance), _LINKS)
    nodes = smallest_in_component(nodes.withColumnRenamed("print", "node"), connected_components(links), "first_id",
                                  "component_id").select(F.col("node").alias("print"), "component_id",
                                                         F.col("component").alias("root"))
    return rows.join(nodes, "print").select("doc_id", "print", "component_id", "root", *carried)


def document_fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
