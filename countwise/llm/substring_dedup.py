"""Removing passages that an earlier document already has.

A window is a fixed number of consecutive words. Documents are dealt into parts by
ranges of ``doc_id``, so whatever stands in an earlier part stands in an earlier
document. The job has three steps:

1. Each part lists its windows as sorted hashes, and whoever gets a range of hashes
   tells each part which of its windows an earlier part has too. A second, independent
   hash confirms that the windows are the same: 96 bits in all, so that even among
   10**13 windows no two different ones are likely to be confused.
2. Each part joins its recurring windows to passages, the longest runs of them, and
   compiles these into an Aho-Corasick automaton over the words themselves.
3. All documents of the part stream through the automaton, which locates every
   occurrence of every passage; words so covered are removed.

Hashes travel once per part, so a passage that a third of all documents share is as
cheap to exchange as any other.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from countwise.llm.storage import task_count
from countwise.llm.words import as_bytes, text_slices, window_hashes, word_hashes

PARTS_PER_TASK = 2
PART_BYTES = 128 << 20


# Windows are given by two arrays of the same length: hashes, and 32 bits of a second hash of each.
Windows = tuple[np.ndarray, np.ndarray]
_NO_WINDOWS = np.zeros(0, np.uint64), np.zeros(0, np.uint32)


def _windows(text: bytes | None, size: int) -> Windows:
    hashed = window_hashes(word_hashes(text or b""), size)
    return hashed[:, 0], hashed[:, 1].astype(np.uint32)


def _together(windows: list[Windows]) -> Windows:
    return tuple(np.concatenate(half) for half in zip(*windows)) if windows else _NO_WINDOWS


def _grouped(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal windows stand together, first come first, and where a new one begins."""
    keys, checks = windows
    order = np.argsort(keys, kind="stable")
    differ = keys[order][1:] != keys[order][:-1]
    if ((checks[order][1:] != checks[order][:-1]) & ~differ).any():  # one hash for several windows
        order = np.lexsort((checks, keys))
        differ = (keys[order][1:] != keys[order][:-1]) | (checks[order][1:] != checks[order][:-1])
    return order, np.concatenate(([True], differ))[: len(order)]


def _packed(keys: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte: the leading bytes are mostly 0 and compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _listed(table: pa.Table) -> list[Windows]:
    """The windows in each row of a table of packed ones."""
    found = []
    for keys, checks in zip(table["keys"].to_pylist(), table["checks"].to_pylist()):
        columns = np.frombuffer(keys, np.uint8).reshape(8, -1)
        found.append((np.cumsum(np.ascontiguousarray(columns.T).view(np.uint64).ravel(), dtype=np.uint64),
                      np.frombuffer(checks, np.uint32)))
    return found


def _by_range(windows: Windows, ranges: int) -> list[tuple[int, Windows]]:
    """Cut sorted windows into equal ranges of their hashes; empty ranges are left out."""
    width = (1 << 64) // ranges + 1
    cuts = np.searchsorted(windows[0], np.array([i * width for i in range(1, ranges)], np.uint64))
    pieces = zip(*[np.split(half, cuts) for half in windows])
    return [(i, piece) for i, piece in enumerate(pieces) if len(piece[0])]


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending")])


def _document_ranks(table: pa.Table) -> np.ndarray:
    """Rank of each row's ``doc_id`` in a sorted table; equal ids share one, null ids come last."""
    ids = table["doc_id"].combine_chunks()
    known = ids.drop_null().to_numpy()
    ranks = np.zeros(len(ids), np.int64)
    if len(known):
        ranks[: len(known)] = np.cumsum(np.concatenate(([0], known[1:] != known[:-1])))
        ranks[len(known):] = ranks[len(known) - 1] + 1
    return ranks


def _recurring(windows: list[Windows], ranks: np.ndarray, earlier: Windows) -> list[np.ndarray]:
    """Which windows of each document are also in an earlier part or a document of smaller rank."""
    sizes = [len(w[0]) for w in windows]
    order, new = _grouped(_together([earlier, *windows]))
    known = len(earlier[0])
    rank = np.concatenate((np.full(known, -1), np.repeat(ranks, sizes)))
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.zeros(len(order), bool)
    found[order] = rank[first] < rank[order]
    return np.split(found[known:], np.cumsum(sizes)[:-1])


def _passages(found: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The words ``[start, end)`` of each run of consecutive recurring windows."""
    edges = np.diff(np.concatenate(([0], found.astype(np.int8), [0])))
    return list(zip(np.flatnonzero(edges == 1).tolist(),
                    (np.flatnonzero(edges == -1) + size - 1).tolist()))


def covered_words(texts: list[bytes | None], ranks: np.ndarray, earlier: Windows,
                  window: int) -> list[np.ndarray]:
    """For each text, which of its words lie in a passage that a smaller rank or ``earlier`` has.

    ``ranks`` must not decrease. A passage confirmed in one document counts in
    that document and all later ones, not in those before it.
    """
    if not texts:
        return []
    found = _recurring([_windows(t, window) for t in texts], ranks, earlier)
    number: dict[bytes, int] = {}
    numbers = [np.fromiter((number.setdefault(w, len(number)) for piece in text_slices(t or b"") for w in piece.split()),
                           np.int64) for t in texts]
    sizes = [len(n) for n in numbers]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for rank, words, marks in zip(ranks.tolist(), numbers, found):
        if marks.any():
            for start, end in _passages(marks, window):
                passage = tuple(words[start:end].tolist())
                if passage not in automaton:
                    automaton.add_word(passage, (end - start, rank))
    covered = [np.zeros(n, bool) for n in sizes]
    if not len(automaton):
        return covered
    automaton.make_automaton()
    for rank, words, cover in zip(ranks.tolist(), numbers, covered):
        if len(words) < window:
            continue
        edges = np.zeros(len(words) + 1, np.int64)
        for last, (length, since) in automaton.iter(tuple(words.tolist())):
            if since <= rank:
                edges[last + 1 - length] += 1
                edges[last + 1] -= 1
        cover[:] = np.cumsum(edges[:-1]) > 0
    return covered


def _in_parts(docs: DataFrame, parts: int, part: str) -> DataFrame:
    """Add ``part``: ranges of ``doc_id`` of about equal row counts; null ids form the last part."""
    edges = docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [i / parts for i in range(1, parts)], min(0.01, 0.2 / parts))
    if not edges:
        return docs.withColumn(part, F.lit(0))
    cut = Bucketizer(splits=[-float("inf"), *sorted(set(edges)), float("inf")], inputCol=f"{part}_key",
                     outputCol=f"{part}_number", handleInvalid="keep")
    parted = cut.transform(docs.withColumn(f"{part}_key", F.col("doc_id").cast("double")))
    return parted.withColumn(part, F.coalesce(F.col(f"{part}_number").cast("int"), F.lit(parts))).drop(
        f"{part}_key", f"{part}_number")


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: what smaller ids don't already say.

    A word goes if it lies in ``window`` consecutive words whose sequence also stands
    in a document with a smaller ``doc_id``, judged on the texts as given. ``kept_text``
    holds the words that are left, joined by one space. Null texts have no words. Rows
    that share a ``doc_id`` don't count as smaller than each other; a null ``doc_id``
    counts as larger than any other. Columns named like an added one are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    docs_columns = docs.columns
    part = "part"
    while any(c.lower().startswith(part) for c in docs_columns):
        part += "_"
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(task_count(docs), -(-held // PART_BYTES))
    parted = _in_parts(docs, max(2, PARTS_PER_TASK * task_count(docs), ranges), part)
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])

    def list_windows(table: pa.Table) -> pa.Table:
        windows = _together([_windows(t, window) for t in as_bytes(table["text"]) if t])
        order, new = _grouped(windows)
        pieces = _by_range(tuple(half[order[new]] for half in windows), ranges)
        return pa.table({"key_range": pa.array([i for i, _ in pieces], pa.int32()),
                         "part": pa.array([table[part][0].as_py()] * len(pieces), pa.int32()),
                         "keys": pa.array([_packed(k) for _, (k, _) in pieces], pa.binary()),
                         "checks": pa.array([c.tobytes() for _, (_, c) in pieces], pa.binary())})

    def find_earlier(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending")])
        lists = _listed(table)
        order, new = _grouped(_together(lists))  # equal windows stay in the order of their parts
        repeated = np.zeros(len(order), bool)
        repeated[order] = ~new
        marks = np.split(repeated, np.cumsum([len(k) for k, _ in lists])[:-1])
        told = [(at, k[m], c[m]) for at, ((k, c), m) in enumerate(zip(lists, marks)) if m.any()]
        return pa.table({"part": table["part"].take(pa.array([at for at, _, _ in told], pa.int64())),
                         "keys": pa.array([_packed(k) for _, k, _ in told], pa.binary()),
                         "checks": pa.array([c.tobytes() for _, _, c in told], pa.binary())})

    def remove(documents: pa.Table, told: pa.Table) -> pa.Table:
        documents = _in_order(documents)
        texts = as_bytes(documents["text"])
        covered = covered_words(texts, _document_ranks(documents), _together(_listed(told)), window)
        kept = [b" ".join(compress((t or b"").split(), (~c).tolist())) for t, c in zip(texts, covered)]
        added = {"n_words": pa.array([len(c) for c in covered], pa.int64()),
                 "n_removed": pa.array([int(c.sum()) for c in covered], pa.int64()),
                 "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        return pa.table({**{c: documents[c] for c in docs_columns}, **added})

    packed = "part int, keys binary, checks binary"
    listed = parted.groupBy(part).applyInArrow(list_windows, f"key_range int, {packed}")
    earlier = listed.groupBy("key_range").applyInArrow(find_earlier, packed)
    return (parted.groupBy(part).cogroup(earlier.groupBy("part"))
            .applyInArrow(remove, schema))


def document_texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what is left."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
