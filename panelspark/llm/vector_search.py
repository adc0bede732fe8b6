"""Nearest neighbours by inner product, over an inverted file with early abandoning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.sources.tables import reliable_checkpoint

#: Dimensions read between two tests.
COLUMNS = 16
#: Vectors and queries that one task compares at most, beyond which a list is split.
CHUNK = 4096
#: Vectors of the sample that each query is compared with before the search.
FIRST = 4096
#: Rounding errors that a bound allows for, as a share of the product of two lengths.
SLACK = 1e-9


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows with an id and a vector that is neither zero nor holds
    nulls, infinities or NaN. Of rows with one id, the one with the least vector counts."""
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & fine).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=1))


class Lists:
    """Centres of the lists, and the axes that vectors are compared along: those that tell most of the
    sample's vectors apart come first, so that a few dimensions decide most pairs."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
        for _ in range(12):
            own = self.nearest(sample)[0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, sample)
            size = np.bincount(own, minlength=len(sums))
            self.centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], self.centres)
        even = sample / np.abs(sample).max(axis=1, keepdims=True)
        even /= _lengths(even)[:, None]
        self.axes = np.linalg.eigh(even.T @ even)[1][:, ::-1]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list whose centre is nearest to each vector, and the distance."""
        own = ((self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T).argmin(axis=1)
        return own, _lengths(vectors - self.centres[own])


def _deal(lists: Lists):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, far = lists.nearest(_matrix(batch.column("vector")))
                yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), pa.array(own), pa.array(far)], names=["vec_id", "vector", "list", "far"])

    return run


def _route(lists: Lists, radius: np.ndarray, ids: np.ndarray, sample: np.ndarray, wanted: int):
    """Send each query to the lists that can hold one of its nearest vectors.

    ``least`` is the score of the last neighbour that the sample alone would give. No vector of a list
    scores higher than its centre by more than the list's ``radius`` times the query's length.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                queries, least = _matrix(part.column("vector")), np.full(part.num_rows, -np.inf)
                if len(ids) > wanted:
                    score = np.where(part.column("vec_id").to_numpy()[:, None] == ids, -np.inf, queries @ sample.T)
                    least = np.partition(score, -wanted, axis=1)[:, -wanted]
                size = _lengths(queries)[:, None]
                most = queries @ lists.centres.T + size * (radius + SLACK * (radius + _lengths(lists.centres)))
                query, own = np.nonzero((radius >= 0) & ~(most < least[:, None]))
                at = pa.array(query)
                yield pa.record_batch([part.column("vec_id").take(at), part.column("vector").take(at), pa.array(own), pa.array(least[query])], names=["vec_id", "vector", "list", "least"])

    return run


def scan(queries: np.ndarray, points: np.ndarray, least: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and point, among them the ``wanted`` with the highest scores that reach ``least``.

    Points come in blocks, and the best so far set the score to beat in the next block. Of each block a
    few dimensions are read at a time. What the rest can add is at most the product of the lengths of
    both rests, so a pair is given up only once it cannot reach that score. Dimensions are read for
    all pairs at once while many are left, and then only for these.
    """
    size, pairs = queries.shape[1], []
    cuts = [*range(COLUMNS, size, COLUMNS), size]
    rest_q, rest_x = ({k: _lengths(v[:, k:]) for k in cuts} for v in (queries, points))
    long_q, long_x = _lengths(queries), _lengths(points)
    limit, best = least, np.full((len(queries), wanted), -np.inf)
    for start in range(0, len(points), 512):
        block, own = points[start : start + 512], slice(start, start + 512)
        beat = limit[:, None] - SLACK * long_q[:, None] * long_x[own]
        alive, part, low = np.ones(beat.shape, bool), 0.0, 0
        while low < size and alive.mean() > 0.1:
            high = min(size, low + COLUMNS)
            part = part + queries[:, low:high] @ block[:, low:high].T
            alive &= ~(part + rest_q[high][:, None] * rest_x[high][own] < beat)
            low = high
        query, point = np.nonzero(alive)
        score = part[query, point]
        while low < size and len(query):
            high = min(size, low + COLUMNS)
            score = score + (queries[query, low:high] * block[point, low:high]).sum(axis=1)
            keep = ~(score + rest_q[high][query] * rest_x[high][own][point] < beat[query, point])
            query, point, score, low = query[keep], point[keep], score[keep], high
        pairs.append((query, point + start))
        full = np.full(alive.shape, -np.inf)
        full[query, point] = score - SLACK * long_q[query] * long_x[own][point]
        best = np.partition(np.concatenate([best, full], axis=1), -wanted, axis=1)[:, -wanted:]
        limit = np.maximum(least, best.min(axis=1))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def _search(lists: Lists, wanted: int):
    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        ids, vectors = stored["vec_id"].to_numpy(), _matrix(stored["vector"])
        names, queries, least = asked["vec_id"].to_numpy(), _matrix(asked["vector"]), asked["least"].to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(ids) and len(names):
            points = vectors @ lists.axes
            for low in range(0, len(names), 256):
                some = queries[low : low + 256]
                query, point = scan(some @ lists.axes, points, least[low : low + 256], wanted + 1)
                score = np.einsum("ij,ij->i", some[query], vectors[point])
                query, point, score = (x[names[low + query] != ids[point]] for x in (query, point, score))
                order = np.lexsort((ids[point], -score, query))
                query, point, score = query[order], point[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < wanted
                found.append((names[low + query[best]], ids[point[best]], score[best]))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(stored: DataFrame, queries: DataFrame, wanted: int = 20, sample: int = 20_000) -> DataFrame:
    """The ``wanted`` vectors of ``stored`` with the largest inner product with each query.

    Stored vectors lie in lists around centres that are fitted on at most ``sample`` of them, drawn
    by a hash of their id; there is a list for every 200 vectors of the sample at most. A query
    reads the lists that can hold one of its neighbours, and within them gives up vectors early (see
    :func:`scan`). Both follow from bounds that always hold, so no neighbour is missed, however long
    or uneven the vectors are; the more they form clusters, the fewer are read. Long lists are split
    between tasks.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product in double precision; ties go to the smaller id. A vector is
    not its own neighbour. Vectors that are null, zero, hold a null or a non-finite number or have
    another length than most of the sample take no part. Repeated rows count once.
    """
    stored = usable_vectors(stored)
    drawn = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    widths = np.array([len(v) for v in drawn["vector"]])
    width = int(np.bincount(widths).argmax()) if len(widths) else 1
    drawn = drawn.filter(pa.array(widths == width)) if len(widths) else drawn
    stored, asked = (rows.filter(F.size("vector") == width) for rows in (stored, usable_vectors(queries)))
    points = _matrix(drawn["vector"])
    lists = Lists(points if len(points) else np.ones((1, width)), max(1, len(points) // 200))
    held = reliable_checkpoint(stored.mapInArrow(_deal(lists), "vec_id long, vector array<double>, list long, far double"))
    radius = np.full(len(lists.centres), -1.0)  # of an empty list
    for r in held.groupBy("list").agg(F.max("far").alias("far")).collect():  # a row for each list at most
        radius[r.list] = r.far
    route = _route(lists, radius, drawn["vec_id"].to_numpy()[:FIRST], points[:FIRST], wanted)
    put = asked.mapInArrow(route, "vec_id long, vector array<double>, list long, least double")
    # pieces of each list, for stored vectors and for queries
    pieces = []
    for rows in (held, put):
        size = {r.list: r["count"] for r in rows.groupBy("list").count().collect()}
        pieces.append(F.array(*(F.lit(-(-size.get(k, 1) // CHUNK)) for k in range(len(lists.centres)))))
    # both sides number the pieces by the same type, or equal ones would be dealt to different tasks
    own = [F.pmod(F.xxhash64("vec_id"), F.get(p, F.col("list").cast("int"))).cast("int").alias("own") for p in pieces]
    all_of = [F.explode(F.sequence(F.lit(0), F.get(p, F.col("list").cast("int")) - 1)).alias("other") for p in pieces]
    held = held.select("vec_id", "vector", "list", own[0], all_of[1]).groupBy("list", "own", "other")
    put = put.select("vec_id", "vector", "least", "list", own[1].alias("other"), all_of[0].alias("own")).groupBy("list", "own", "other")
    found = held.cogroup(put).applyInArrow(_search(lists, wanted), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
