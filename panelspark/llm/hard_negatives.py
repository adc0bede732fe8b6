"""Hard negatives: rows of other labels that are close to an anchor, but not as close as its positives."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.whole_vectors import LARGEST, matrix, products, whole_vectors
from panelspark.sources.tables import new_run_dir, written

#: Split points at each node of the tree, and levels at most.
WAYS, DEPTH = 8, 12
#: Stored rows, and anchors, that one task compares at most; larger leaves are split.
CHUNK = 4096
#: The lowest and the highest score.
LOWEST, HIGHEST = -LARGEST, LARGEST


class SplitTree:
    """A tree whose nodes deal vectors to the nearest of several split points.

    Vectors get one more dimension that makes them all ``longest`` long, so that a score (an inner
    product) and a distance from an anchor determine each other. For each split point the node keeps
    the range of its distances to the vectors of every subtree, its own and its siblings'.
    """

    def __init__(self, sample: np.ndarray, longest: float, leaf: int):
        self.longest, self.points, self.children, self.leaves = longest, [], [], 0
        self.root = self._grow(self.lifted(sample), leaf, DEPTH, np.random.default_rng(1))
        self.near = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.far = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def lifted(self, numbers: np.ndarray) -> np.ndarray:
        points = numbers.astype(float)
        return np.column_stack([points, np.sqrt(np.maximum(0, self.longest**2 - (points**2).sum(axis=1)))])

    def _grow(self, points: np.ndarray, leaf: int, depth: int, random: np.random.Generator) -> int:
        """A node's number, or -1 - the number of a leaf."""
        drawn = points[random.permutation(len(points))[: 3 * WAYS]]
        chosen = drawn[:1]
        while 0 < len(chosen) < WAYS:  # each split point lies as far as possible from the others
            gap = distances(drawn, chosen).min(axis=1)
            if gap.max() <= 1e-6 * self.longest:
                break
            chosen = np.vstack([chosen, drawn[gap.argmax()]])
        if len(points) <= leaf or len(chosen) < 2 or not depth:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(chosen)
        self.children.append([])
        own = distances(points, chosen).argmin(axis=1)
        self.children[node] = [self._grow(points[own == k], leaf, depth - 1, random) for k in range(len(chosen))]
        return node

    def deal(self, numbers: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """The leaf of each vector, and per node, subtree and split point the range of distances."""
        points, leaf, ranges = self.lifted(numbers), np.zeros(len(numbers), np.int32), []
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                gap = distances(points[rows], self.points[node])
                own = gap.argmin(axis=1)
                for k in np.unique(own).tolist():
                    inside = gap[own == k]
                    ranges += [(node, k, i, lo, hi) for i, (lo, hi) in enumerate(zip(inside.min(axis=0).tolist(), inside.max(axis=0).tolist(), strict=True))]
                    todo.append((self.children[node][k], rows[own == k]))
        return leaf, ranges

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that may hold a score within a window of each anchor, with these anchors.

        A window of scores is a ring around the anchor. A subtree is left out if, for some split
        point, its range of distances shows that no vector of it can lie in any ring.
        """
        size, slack = (anchors.astype(float) ** 2).sum(axis=1)[:, None] + self.longest**2, 1e-6 * self.longest
        outer = np.where(low <= high, np.sqrt(np.maximum(0, size - 2.0 * low)) + slack, -np.inf)
        inner = np.sqrt(np.maximum(0, size - 2.0 * high)) - slack
        points = np.column_stack([anchors.astype(float), np.zeros(len(anchors))])
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                yield -1 - node, rows
                continue
            gap = distances(points[rows], self.points[node])
            for k, child in enumerate(self.children[node]):
                least = np.maximum(gap - self.far[node][k], self.near[node][k] - gap).max(axis=1)
                most = (gap + self.far[node][k]).min(axis=1)
                there = ((least[:, None] <= outer[rows]) & (most[:, None] >= inner[rows])).any(axis=1)
                if there.any():
                    todo.append((child, rows[there]))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def _leaves(tree: SplitTree):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([*batch.columns, pa.array(tree.deal(matrix(batch.column("numbers")))[0])], names=[*batch.schema.names, "leaf"])

    return run


def _ranges(tree: SplitTree):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = tree.deal(matrix(batch.column("numbers")))[1] if batch.num_rows else []
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found, strict=True)], names=["node", "child", "point", "near", "far"])

    return run


def _route(tree: SplitTree, sample: pa.Table, same: bool, wanted: int):
    """Raise the lower end of each window to the score of the last row that the sample alone would
    give, and send each anchor to the leaves that the tree leaves over."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn, ids, labels = matrix(sample["numbers"]), sample["vec_id"].to_numpy(), sample["label"].to_numpy()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                anchors, low, high = (matrix(part.column(name)) for name in ("numbers", "low", "high"))
                scores = products(anchors, drawn)
                fits = (part.column("label").to_numpy()[:, None] == labels) == same
                fits &= part.column("vec_id").to_numpy()[:, None] != ids
                if len(ids) >= wanted:
                    for k in range(low.shape[1]):
                        inside = fits & (scores >= low[:, k, None]) & (scores <= high[:, k, None])
                        last = np.partition(np.where(inside, scores, LOWEST), -wanted, axis=1)[:, -wanted]
                        low[:, k] = np.maximum(low[:, k], last)
                for leaf, rows in tree.reached(anchors, low, high):
                    raised = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * low.shape[1], low[rows].ravel())
                    sent = part.take(pa.array(rows))
                    sent = sent.set_column(sent.schema.get_field_index("low"), "low", raised)
                    yield pa.record_batch([*sent.columns, pa.array(np.full(len(rows), leaf, np.int32))], names=[*sent.schema.names, "leaf"])

    return run


def _search(same: bool, wanted: int):
    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 4]
        if len(stored) and len(asked):
            rows, ids, labels = matrix(stored["numbers"]), stored["vec_id"].to_numpy(), stored["label"].to_numpy()
            anchors, low, high = (matrix(asked[name]) for name in ("numbers", "low", "high"))
            names, own = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
            for at in range(0, len(names), 128):
                some = slice(at, at + 128)
                scores = products(anchors[some], rows)
                fits = ((own[some, None] == labels) == same) & (names[some, None] != ids)
                for k in range(low.shape[1]):
                    anchor, row = np.nonzero(fits & (scores >= low[some, k, None]) & (scores <= high[some, k, None]))
                    score = scores[anchor, row]
                    order = np.lexsort((ids[row], -score, anchor))
                    anchor, row, score = anchor[order], row[order], score[order]
                    best = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < wanted
                    found.append([names[at + anchor[best]], np.full(best.sum(), k), ids[row[best]], score[best]])
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["anchor_id", "window", "vec_id", "score"])

    return run


class Searcher:
    """Exact search for the highest scores within windows, over a tree of all rows.

    The tree is fitted on at most ``sample`` rows, drawn by a hash of their ids; its ranges of
    distances and its leaves cover every row.
    """

    def __init__(self, rows: DataFrame, out: str, sample: int):
        self.sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
        size = F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        count, longest = rows.agg(F.count("*"), F.max(size)).head()
        leaf = max(32, len(self.sample) * CHUNK // max(count, 1))
        self.tree = SplitTree(matrix(self.sample["numbers"]), (longest or 0) ** 0.5, leaf)
        ranges = rows.select("numbers").mapInArrow(_ranges(self.tree), "node long, child long, point long, near double, far double")
        for r in ranges.groupBy("node", "child", "point").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
            self.tree.near[r.node][r.child, r.point], self.tree.far[r.node][r.child, r.point] = r.near, r.far
        self.rows = written(rows.mapInArrow(_leaves(self.tree), "vec_id long, label long, numbers array<long>, leaf int"), os.path.join(out, "leaves"))

    def highest(self, anchors: DataFrame, same: bool, wanted: int, out: str) -> DataFrame:
        """The ``wanted`` rows with the highest scores in each window of each anchor, among those with
        its label or with another. Anchors have ``low`` and ``high``, the ends of their windows."""
        schema = "vec_id long, label long, numbers array<long>, low array<long>, high array<long>, leaf int"
        sent = written(anchors.mapInArrow(_route(self.tree, self.sample, same, wanted), schema), out)
        pieces = []
        for rows in (self.rows, sent):  # pieces of each leaf; a row for each leaf at most
            size = {r.leaf: r["count"] for r in rows.groupBy("leaf").count().collect()}
            pieces.append(F.get(F.array(*[F.lit(-(-size.get(k, 1) // CHUNK)) for k in range(self.tree.leaves)]), F.col("leaf")))
        # both sides number the pieces by the same type, or equal ones would be dealt to different tasks
        own = [F.pmod(F.xxhash64("vec_id"), p).cast("int") for p in pieces]
        every = [F.explode(F.sequence(F.lit(0), p - 1)) for p in pieces]
        keys = ["leaf", "row_piece", "anchor_piece"]
        stored = self.rows.select("*", own[0].alias("row_piece"), every[1].alias("anchor_piece")).groupBy(*keys)
        asked = sent.select("*", every[0].alias("row_piece"), own[1].alias("anchor_piece")).groupBy(*keys)
        found = stored.cogroup(asked).applyInArrow(_search(same, wanted), "anchor_id long, window long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    sample: int = 8192,
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels within a window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on ``vec_id``. A
    row's score is its inner product with the anchor, where a component x counts as
    floor(scale * x). An anchor's positives are the ``positives`` other rows of its label with the highest
    scores. A negative's score lies between the two percentages ``window`` of the positive's, so
    that rows which are probably labelled wrongly stay out. All of this is exact.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``, with up to ``negatives`` rows for each positive, highest score first; ties go to
    the smaller id. A positive score below 0 has no negatives. Rows take no part if their id, label or
    vector is null, if the vector holds a null or a non-finite number, or if it has another length than
    most. Of rows with one id, the one with the least label and vector counts. A score beyond the range
    of 64 bits counts as the end of that range. An empty table gives no rows. Other columns are not
    returned.
    """
    out = new_run_dir(vectors.sparkSession, "hard_negatives")
    rows = whole_vectors(vectors.filter("vec_id is not null and label is not null"), scale, "label", limit=float("inf"), kind="long")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "numbers")).alias("r")).select("vec_id", "r.*")
    rows = written(rows, os.path.join(out, "numbers"))
    usual = rows.groupBy(F.size("numbers").alias("width")).count().orderBy(F.desc("count"), "width").head()
    rows = rows.filter(F.size("numbers") == (usual.width if usual else 0))
    search = Searcher(rows, out, sample)

    asked = rows.filter(anchors)
    everything = asked.select("*", F.array(F.lit(LOWEST)).alias("low"), F.array(F.lit(HIGHEST)).alias("high"))
    found = search.highest(everything, True, positives, os.path.join(out, "asked_positives"))
    found = found.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = written(found, os.path.join(out, "positives"))

    # Windows in whole numbers; one that is missing holds nothing.
    score = F.col("positive_score").cast("decimal(38,0)")
    low, high = F.ceil(score * window[0] / 100).cast("long"), F.floor(score * window[1] / 100).cast("long")
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("window", F.struct(low.alias("low"), high.alias("high"))))).alias("of"))
    ends = [F.array(*[F.coalesce(F.try_element_at("of", F.lit(k).cast("long"))[end], F.lit(none)) for k in range(positives)]).alias(end) for end, none in (("low", 1), ("high", 0))]
    asked = asked.join(windows, "vec_id").select("vec_id", "label", "numbers", *ends)
    close = search.highest(asked, False, negatives, os.path.join(out, "asked_negatives"))
    close = close.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return close.join(found, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
