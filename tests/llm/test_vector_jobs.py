"""Clusters and hard negatives against brute force; all vectors are made up."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from panelspark.llm.centroids import cluster_vectors
from panelspark.llm.hard_negatives import mine_hard_negatives
from panelspark.llm.whole_vectors import LARGEST, products

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, window int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA).repartition(5)


def expected_clusters(rows: dict, clusters: int, rounds: int) -> dict:
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [[int(np.floor(64 * x)) for x in rows[i]] for i in ids]
    points = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows.items()}

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = {i: nearest(p)[1] for i, p in points.items()}
        for k in range(len(centres)):
            held = [points[i] for i in points if own[i] == k]
            if held:
                centres[k] = [sum(column) // len(held) for column in zip(*held, strict=True)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (nearest(p)[1], nearest(p)[0], names[nearest(p)[1]]) for i, p in points.items()}


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = {i: (draw.normal(size=6) + 3 * (i % 4)).tolist() for i in range(300)}
    rows |= {i: rows[7] for i in range(300, 320)}
    odd = [(900, None, 1), (901, [1.0] * 5, 1), (902, [None] * 6, 1), (903, [float("nan")] * 6, 1), (904, [float("inf")] * 6, 1), (905, [1e30] * 6, 1)]
    got = cluster_vectors(table(spark, [(i, v, 0) for i, v in rows.items()] + odd), 5, 3, width=6).collect()
    expected = expected_clusters(rows, 5, 3)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == expected
    assert {r.inertia for r in got} == {sum(d for _, d, _ in expected.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for k, d, _ in expected.values() if k == r.cluster)


def test_clusters_of_few_vectors(spark):
    rows = table(spark, [(1, [0.0, 1.0], 1), (1, [0.0, 1.0], 1), (None, [5.0, 5.0], 1)])
    got = cluster_vectors(rows, 16, 3, width=2).collect()
    assert len(got) == 3 and {r.inertia for r in got} == {0}
    assert cluster_vectors(rows.limit(0), width=2).count() == 0


def expected_negatives(rows: dict, anchors, positives: int, negatives: int) -> set:
    points = {i: np.floor(256 * np.array(v)).astype(int) for i, (v, _) in rows.items()}
    out = set()
    for a in anchors:
        score = {i: int(points[a] @ p) for i, p in points.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1]][:positives]:
            fits = [i for i in order if rows[i][1] != rows[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, k, n, score[p], score[n]) for k, n in enumerate(fits[:negatives], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    """Tight clusters, so that the tree leaves out leaves; copies, so that scores tie."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    rows = {i: ((centres[i % 12] + 0.2 * draw.normal(size=8)).tolist(), int(draw.integers(0, 4))) for i in range(1500)}
    rows |= {i: (rows[20][0], i % 3) for i in range(1500, 1560)}
    odd = [(2000, None, 1), (2020, rows[0][0], None), (2040, [None] * 8, 1), (2060, [float("inf")] * 8, 1), (2080, [1.0], 1), (None, rows[0][0], 1), (0, *rows[0])]
    vectors = table(spark, [(i, *r) for i, r in rows.items()] + odd)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0, sample=400)
    got = [(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got.collect()]
    expected = expected_negatives(rows, range(0, 1560, 20), 5, 10)
    assert len(got) == len(expected) > 1000 and set(got) == expected


def test_hard_negatives_of_few_rows(spark):
    rows = table(spark, [(20, [1.0, 0.0], 1), (21, [1.0, 0.0], 1), (22, [0.5, 0.0], 2), (23, [1.0, 0.0], 2)])
    got = [tuple(r) for r in mine_hard_negatives(rows, F.col("vec_id") % 20 == 0).collect()]
    assert got == [(20, 21, 1, 22, 65536, 32768)]
    assert mine_hard_negatives(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_hard_negatives_of_large_numbers(spark):
    """Components far beyond the usual range, in some rows and in all."""
    draw = np.random.default_rng(4)
    rows = {i: ((draw.normal(size=8) * (3e5 if i % 3 else 1)).tolist(), int(draw.integers(0, 3))) for i in range(300)}
    got = mine_hard_negatives(table(spark, [(i, *r) for i, r in rows.items()]), F.col("vec_id") % 20 == 0, sample=100)
    got = {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got.collect()}
    assert got == expected_negatives(rows, range(0, 300, 20), 5, 10) and len(got) > 100


def test_products_beyond_floating_point():
    numbers = np.array([[3, 2**40 + 1], [2**30 + 1, -5], [2**62, 2**62], [7, 0]])
    exact = [[sum(int(x) * int(y) for x, y in zip(a, b, strict=True)) for b in numbers] for a in numbers]
    assert products(numbers, numbers).tolist() == [[max(-LARGEST, min(LARGEST, x)) for x in row] for row in exact]


def test_hard_negatives_over_many_tasks(spark, many_tasks):
    draw = np.random.default_rng(7)
    rows = {i: (draw.normal(size=8).tolist(), int(draw.integers(0, 4))) for i in range(1200)}
    got = mine_hard_negatives(table(spark, [(i, *r) for i, r in rows.items()]), F.col("vec_id") % 20 == 0, sample=400)
    got = {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got.collect()}
    assert got == expected_negatives(rows, range(0, 1200, 20), 5, 10)
