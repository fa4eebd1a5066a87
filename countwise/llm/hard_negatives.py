"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

Every node of the tree has several split points, and a vector goes to the nearest of
them. The node also stores, for every split point and every subtree, how near and how
far from that point the subtree's vectors lie. A search asks for the vectors whose
distance from an anchor lies within a ring, and by the triangle inequality a subtree
whose stored range misses the ring around one of the split points has none of them.
Leaves that remain are compared exactly, so the tree saves work but never a result.

Scores are inner products. One more coordinate gives all vectors the same length, after
which a higher score means a smaller distance, and a window of scores is a ring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import stored
from countwise.operators.basic import first_per_group

SHARD_BYTES = 64 << 20
LEAF_ROWS = 2048
_ANCHORS_AT_ONCE = 256
# Scores lie within 2**56, so these stand for no score and for no limit.
_NONE, _MOST = -(1 << 57), 1 << 57
_FOUND = "anchor long, slot int, score long, vec_id long"
_ARROW_FOUND = pa.schema([("anchor", pa.int64()), ("slot", pa.int32()), ("score", pa.int64()), ("vec_id", pa.int64())])


@dataclass
class HyperplaneTree:
    """Nodes with split points; ``children`` are node numbers, or ``~leaf`` for leaves.

    ``near[node][i, j]`` and ``far[node][i, j]`` bound the distance from split point ``i``
    to the vectors below child ``j``.
    """

    points: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    near: list[np.ndarray] = field(default_factory=list)
    far: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    def grow(self, vectors: np.ndarray, leaf_size: int, ways: int, rng: np.random.Generator) -> int:
        """Add a subtree for ``vectors`` and return its number."""
        if len(vectors) > max(leaf_size, 2 * ways):
            drawn = vectors[rng.choice(len(vectors), min(len(vectors), 3 * ways), replace=False)]
            chosen, gap = [0], distances(drawn, drawn[:1])[:, 0]
            while len(chosen) < ways and gap.max() > 1e-6 * np.abs(drawn).max():
                chosen.append(int(gap.argmax()))  # the one farthest from those chosen before
                gap = np.minimum(gap, distances(drawn, drawn[chosen[-1:]])[:, 0])
            nearest = distances(vectors, drawn[chosen]).argmin(axis=1)
            if len(np.unique(nearest)) > 1:
                node = len(self.points)
                self.points.append(drawn[chosen])
                self.near.append(np.full((len(chosen),) * 2, np.inf))
                self.far.append(np.full((len(chosen),) * 2, -np.inf))
                self.children.append(np.zeros(len(chosen), np.int64))
                for child in range(len(chosen)):
                    self.children[node][child] = self.grow(vectors[nearest == child], leaf_size, ways, rng)
                return node
        self.leaves += 1
        return ~(self.leaves - 1)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector; widens the stored ranges to hold them."""
        leaf = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))] if self.points else []
        while waiting:
            node, rows = waiting.pop()
            away = distances(vectors[rows], self.points[node])
            nearest = away.argmin(axis=1)
            for child in np.unique(nearest):
                own = nearest == child
                self.near[node][:, child] = np.minimum(self.near[node][:, child], away[own].min(axis=0))
                self.far[node][:, child] = np.maximum(self.far[node][:, child], away[own].max(axis=0))
                if (below := self.children[node][child]) < 0:
                    leaf[rows[own]] = ~below
                else:
                    waiting.append((below, rows[own]))
        return leaf

    def reached(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """For every anchor and leaf, whether the leaf may have vectors from ``inner`` to ``outer`` away."""
        found = np.zeros((len(anchors), self.leaves), bool)
        waiting = [(0, np.arange(len(anchors)))] if self.points else []
        if not waiting:
            found[:] = True
        while waiting:
            node, rows = waiting.pop()
            away = distances(anchors[rows], self.points[node])
            least = np.maximum(away - outer[rows, None], inner[rows, None] - away)
            most = away + outer[rows, None]
            open_ = ((self.far[node] >= least[:, :, None]) & (self.near[node] <= most[:, :, None])).all(axis=1)
            for child, below in enumerate(self.children[node]):
                if below < 0:
                    found[rows, ~below] = open_[:, child]
                elif open_[:, child].any():
                    waiting.append((below, rows[open_[:, child]]))
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class _Space:
    """How vectors are packed into bytes, and the length that the extra coordinate gives them."""

    width: int
    packed: np.dtype
    exact: np.dtype
    square: float

    def unpack(self, column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        data = b"".join(column.to_pylist())
        return np.frombuffer(data, self.packed).reshape(-1, self.width).astype(self.exact)

    def lifted(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float64)
        extra = np.sqrt(np.maximum(self.square - (points * points).sum(axis=1), 0))
        return np.hstack([points, extra[:, None]])

    def ring(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances at which scores from ``low`` to ``high`` lie, a little wider than rounding needs."""
        both = (anchors.astype(np.float64) ** 2).sum(axis=1) + self.square
        slack = 1e-6 * math.sqrt(self.square) + 1e-6
        inner, outer = (np.sqrt(np.maximum(both - 2 * s, 0)) for s in (high, low))
        return inner - slack, outer + slack


def _nothing(rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full((rows, k), _NONE), np.zeros((rows, k), np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest of each row's ``scores`` and their ids; columns are in the order of ids."""
    every = np.arange(len(scores))
    top, named = _nothing(len(scores), k)
    for place in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        top[:, place], named[:, place] = scores[every, at], ids[at]
        scores[every, at] = _NONE
    return top, named


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    scores, ids = np.hstack([a[0], b[0]]), np.hstack([a[1], b[1]])
    order = np.lexsort((ids, -scores), axis=1)[:, : a[0].shape[1]]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _search(vectors: DataFrame, anchors: DataFrame, space: _Space, same_label: bool, k: int) -> DataFrame:
    """For each window of every anchor, the ``k`` best of the vectors of its label, or of all others.

    ``vectors`` are dealt into shards, and ``anchors`` say which leaves of a shard they
    ask. A task holds the vectors of one shard while the anchors stream past.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, leaves = None, [], {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            shards, sides = table["shard"].to_numpy(), table["side"].to_numpy()
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(sides) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)]):
                if start == end:
                    continue
                piece = table.slice(start, end - start)
                if shards[start] != shard:
                    shard, held, leaves = shards[start], [], {}
                if not sides[start]:
                    held.append(piece)
                elif held or leaves:
                    if held:
                        leaves, held = _by_leaf(pa.concat_tables(held), space), []
                    for at in range(0, piece.num_rows, _ANCHORS_AT_ONCE):
                        yield ask(piece.slice(at, _ANCHORS_AT_ONCE), leaves)

    def ask(asking: pa.Table, leaves: dict) -> pa.RecordBatch:
        points, numbers, labels = space.unpack(asking["point"]), asking["row"].to_numpy(), asking["label"].to_numpy()
        windows = [np.frombuffer(w, np.int64).reshape(-1, 2) for w in asking["windows"].to_pylist()]
        slots = max(len(w) for w in windows)
        limits = np.zeros((len(windows), slots, 2), np.int64)
        limits[:, :, 0] = 1  # a window that ends before it begins holds nothing
        for row, window in enumerate(windows):
            limits[row, : len(window)] = window
        asked = asking["leaves"].to_pylist()
        best = [_nothing(len(points), k) for _ in range(slots)]
        for leaf, (ids, rows, own_labels, own) in leaves.items():
            who = np.flatnonzero([leaf in a for a in asked])
            if not len(who):
                continue
            scores = (points[who] @ own.T).astype(np.int64)
            fits = (labels[who, None] == own_labels) == same_label
            fits &= numbers[who, None] != rows
            for slot in range(slots):
                low, high = limits[who, slot, 0, None], limits[who, slot, 1, None]
                inside = np.where(fits & (scores >= low) & (scores <= high), scores, _NONE)
                new = _merged((best[slot][0][who], best[slot][1][who]), _best(inside, ids, k))
                best[slot][0][who], best[slot][1][who] = new
        out = []
        for slot, (scores, ids) in enumerate(best):
            row, place = np.nonzero(scores > _NONE)
            out.append((numbers[row], np.full(len(row), slot), scores[row, place], ids[row, place]))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, _ARROW_FOUND.types)],
                                          schema=_ARROW_FOUND)

    both = vectors.unionByName(anchors)
    return both.repartition("shard").sortWithinPartitions("shard", "side").mapInArrow(scan, _FOUND)


def _by_leaf(table: pa.Table, space: _Space) -> dict[int, tuple]:
    """Ids, row numbers, labels and points of each leaf, in the order of ids."""
    table = table.sort_by("vec_id")
    leaf = np.array([a[0] for a in table["leaves"].to_pylist()])
    parts = [table[c].to_numpy() for c in ("vec_id", "row", "label")] + [space.unpack(table["point"])]
    return {int(n): tuple(p[leaf == n] for p in parts) for n in np.unique(leaf)}


def _whole(x: Column) -> Column:
    return F.floor(F.lit(256.0) * x.cast("double"))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, ways: int = 16,
                   sample: int = 20_000) -> DataFrame:
    """Vectors of other labels that score nearly as high for an anchor as one of its own label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` chooses those to
    search for. Components ``x`` become ``floor(256 * x)``, and a score is an inner
    product; equal scores are ordered by ``vec_id``. For each anchor and each of its
    ``positives`` best rows of the same label, the result has the best ``negatives`` rows of
    other labels that score from ``low_percent`` to ``high_percent`` of the positive:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows with a null in any of the three columns or in the vector, or a number in it that
    isn't finite, take no part; nor do vectors with a length of 2**28 or more after
    scaling, whose scores don't fit a long. Shorter vectors count as if they ended in
    zeros. Every repeated row counts. The tree is grown from about ``sample`` rows; all are
    searched.
    """
    value = F.col("embedding")
    square = F.aggregate(value, F.lit(0.0), lambda total, x: total + F.pow(F.lit(256.0) * x.cast("double"), F.lit(2.0)))
    usable = vectors.select("vec_id", "label", "embedding", anchor.alias("is_anchor")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (square < 2.0 ** 56))
    whole_square = F.aggregate(value, F.lit(0.0), lambda total, x: total + F.pow(_whole(x).cast("double"), F.lit(2.0)))
    count, asking, width, longest = usable.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding")), F.max(whole_square)).first()
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, "
              "positive_score long, negative_score long")
    if not asking or not width:
        return vectors.sparkSession.createDataFrame([], schema)
    packed = next(t for t in (np.int16, np.int32, np.int64) if longest < float(np.iinfo(t).max) ** 2)
    space = _Space(width, np.dtype(packed), np.dtype(np.float64 if longest < 2 ** 53 else np.int64), longest)

    def pack(column: pa.Array) -> np.ndarray:
        points = np.zeros((len(column), width))
        lengths = np.asarray(column.value_lengths())
        filled = np.arange(width) < lengths[:, None]
        points[filled] = np.floor(256.0 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        return points.astype(packed)

    share = min(1.0, sample / count)
    drawn = usable.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).orderBy("vec_id")
    learned = drawn.select("label", "embedding").limit(2 * sample).toArrow().combine_chunks()
    known = pack(learned["embedding"].combine_chunks()) if learned.num_rows else np.zeros((0, width), packed)
    known, known_labels = known.astype(space.exact), learned["label"].to_numpy()
    tree = HyperplaneTree()
    tree.grow(space.lifted(known), max(4, int(LEAF_ROWS * share)), ways, np.random.default_rng(0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "vec_id", "label", "is_anchor", "point", "leaf", "node", "pair", "near", "far"]
        for batch in batches:
            points = pack(batch["embedding"])
            leaf = tree.place(space.lifted(points.astype(space.exact)))
            none = [pa.nulls(len(leaf), t) for t in (pa.int32(), pa.int32(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vec_id"], batch["label"], batch["is_anchor"],
                 pa.array([p.tobytes() for p in points], pa.binary()), pa.array(leaf, pa.int32()), *none], names=names)
        for node, (near, far) in enumerate(zip(tree.near, tree.far)):
            pairs = np.flatnonzero(near.ravel() < np.inf)
            none = [pa.nulls(len(pairs), t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*none, pa.array(np.full(len(pairs), node), pa.int32()), pa.array(pairs, pa.int32()),
                 pa.array(near.ravel()[pairs]), pa.array(far.ravel()[pairs])], names=names)

    placed = stored(
        usable.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
                      F.col("label").cast("int"), "embedding", F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))
        .mapInArrow(place, "row long, vec_id long, label int, is_anchor boolean, point binary, leaf int, "
                           "node int, pair int, near double, far double"), "placed_vectors")
    for r in placed.filter("node is not null").groupBy("node", "pair").agg(F.min("near"), F.max("far")).collect():
        tree.near[r[0]].ravel()[r[1]], tree.far[r[0]].ravel()[r[1]] = r[2], r[3]
    rows = placed.filter("leaf is not null").drop("node", "pair", "near", "far")

    # So many shards that sending every anchor to each moves no more than the table, and more once they fill a task.
    shards = max(math.ceil(count * width * space.packed.itemsize / SHARD_BYTES), min(count // asking, count // 1024), 1)
    most = math.ceil(count / shards)
    sizes = np.zeros(tree.leaves, np.int64)
    for r in rows.groupBy("leaf").count().collect():
        sizes[r[0]] = r[1]
    pieces = np.maximum(1, -(-sizes // most))  # leaves too large for a shard are cut
    first, shard, filled = np.zeros(tree.leaves, np.int64), -1, most + 1
    for leaf in range(tree.leaves):
        if pieces[leaf] > 1 or filled + sizes[leaf] > most:
            shard, filled = shard + 1, 0
        first[leaf] = shard
        shard, filled = shard + pieces[leaf] - 1, most if pieces[leaf] > 1 else filled + sizes[leaf]
    dealt = F.broadcast(rows.sparkSession.createDataFrame(
        [(i, int(first[i]), int(pieces[i])) for i in range(tree.leaves)], "leaf int, first int, pieces int"))
    columns = ["shard", "side", "row", "vec_id", "label", "point", "leaves", "windows"]
    searched = rows.join(dealt, "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("row"), F.col("pieces"))).cast("int").alias("shard"),
        F.lit(0).alias("side"), "row", "vec_id", "label", "point", F.array("leaf").alias("leaves"),
        F.lit(None).cast("binary").alias("windows"))

    def send(asking: pa.RecordBatch, points: np.ndarray, windows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """One row for each shard that may have something in a window of the anchor."""
        open_ = [w[w[:, 0] <= w[:, 1]] for w in windows]
        some = np.array([len(w) > 0 for w in open_])
        low, high = (np.array([f(w[:, side]) if len(w) else 0 for w in open_], np.float64)
                     for f, side in ((np.min, 0), (np.max, 1)))
        lifted = np.hstack([points.astype(np.float64), np.zeros((len(points), 1))])
        reached = tree.reached(lifted, *space.ring(points, low, high)) & some[:, None] & (sizes > 0)
        out = {c: [] for c in ("shard", "at", "leaves")}
        for at in range(len(points)):
            leaves = np.flatnonzero(reached[at])
            asked: dict[int, list[int]] = {}
            for leaf in leaves.tolist():
                for shard in range(first[leaf], first[leaf] + pieces[leaf]):
                    asked.setdefault(int(shard), []).append(leaf)
            out["shard"] += asked
            out["leaves"] += asked.values()
            out["at"] += [at] * len(asked)
        at = pa.array(out["at"], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["shard"], pa.int32()), pa.array(np.ones(len(at)), pa.int32()),
             *[asking[c].take(at) for c in ("row", "vec_id", "label", "point")],
             pa.array(out["leaves"], pa.list_(pa.int32())),
             pa.array([windows[i].tobytes() for i in out["at"]], pa.binary())], names=columns)

    def ask_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ANCHORS_AT_ONCE):
                asking = batch.slice(start, _ANCHORS_AT_ONCE)
                points = space.unpack(asking["point"])
                # The sample already has this many rows of the label, so the best of all score no less.
                scores = np.where(np.asarray(asking["label"])[:, None] == known_labels, points @ known.T, _NONE)
                enough = positives + 1  # the anchor itself may be among them
                least = (np.partition(scores, -enough, axis=1)[:, -enough] if scores.shape[1] >= enough
                         else np.full(len(points), _NONE))
                yield from send(asking, points, [np.array([[s, _MOST]], np.int64) for s in least])

    def ask_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ANCHORS_AT_ONCE):
                asking = batch.slice(start, _ANCHORS_AT_ONCE)
                scores = [np.array(s) for s in asking["scores"].to_pylist()]
                yield from send(asking, space.unpack(asking["point"]),
                                [np.stack([-(-low_percent * s // 100), high_percent * s // 100], axis=1) for s in scores])

    anchors = rows.filter("is_anchor").drop("leaf", "is_anchor")
    sent = ("shard int, side int, row long, vec_id long, label int, point binary, leaves array<int>, windows binary")
    found = _search(searched, anchors.mapInArrow(ask_positives, sent), space, True, positives)
    found = first_per_group(found, ["anchor"], [F.desc("score"), F.col("vec_id")], positives)
    own = stored(found.groupBy("anchor").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("positives")), "positives")
    asking = anchors.join(own.withColumnRenamed("anchor", "row"), "row").withColumn("scores", F.col("positives.score"))
    found = _search(searched, asking.drop("positives").mapInArrow(ask_negatives, sent), space, False, negatives)
    ranked = first_per_group(found, ["anchor", "slot"], [F.desc("score"), F.col("vec_id")], negatives)
    by_positive = ranked.groupBy("anchor", "slot").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("negatives"))
    pairs = own.select("anchor", F.posexplode("positives").alias("slot", "positive"))
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return (by_positive.join(pairs, ["anchor", "slot"]).join(named, "anchor")
            .select("anchor_id", "positive", F.posexplode("negatives").alias("place", "negative"))
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.col("negative.score").alias("negative_score")))

