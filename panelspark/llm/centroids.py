"""Clusters around centroids, with exact whole-number arithmetic and incremental products."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.whole_vectors import matrix, products, whole_vectors
from panelspark.sources.tables import new_run_dir, written

STATE = "vec_id long, numbers array<int>, products array<long>, cluster int, distance long"


def changed_products(numbers: np.ndarray, known: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The products of vectors with the ``new`` centroids, from those ``known`` with the ``old`` ones.

    For each centroid only the components that changed are read.
    """
    known = known.copy()
    for k, step in enumerate(new - old):
        moved = np.flatnonzero(step)
        if len(moved):
            known[:, k] += products(numbers[:, moved], step[None, moved])[:, 0]
    return known


def _assign(old: np.ndarray, new: np.ndarray):
    """Move the stored products on to the ``new`` centroids and find each vector's nearest one."""
    size = (new**2).sum(axis=1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = matrix(batch.column("numbers"))
                known = matrix(batch.column("products")) if "products" in batch.schema.names else np.zeros((len(numbers), len(new)), np.int64)
                known = changed_products(numbers, known, old, new)
                far = size - 2 * known
                cluster = far.argmin(axis=1)  # the first of equal ones
                distance = far[np.arange(len(far)), cluster] + (numbers**2).sum(axis=1)
                lists = pa.ListArray.from_arrays(np.arange(len(known) + 1, dtype=np.int32) * len(new), known.ravel())
                columns = [batch.column("vec_id"), batch.column("numbers"), lists, pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.record_batch(columns, names=["vec_id", "numbers", "products", "cluster", "distance"])

    return run


def _partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per cluster and component, the sum over the partition and the number of vectors."""
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    for batch in batches:
        numbers, cluster = matrix(batch.column("numbers")), batch.column("cluster").to_numpy()
        for k in np.unique(cluster).tolist():
            own = numbers[cluster == k]
            sums[k] = sums.get(k, 0) + own.sum(axis=0)
            counts[k] = counts.get(k, 0) + len(own)
    for k, total in sums.items():
        n = len(total)
        yield pa.record_batch(
            [pa.array(np.full(n, k, np.int32)), pa.array(np.arange(n, dtype=np.int32)), pa.array(total), pa.array(np.full(n, counts[k]))],
            names=["cluster", "at", "total", "n"],
        )


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a cluster without vectors keeps its centroid. Reads one row
    for each component of each centroid."""
    sums = state.select("numbers", "cluster").mapInArrow(_partial_sums, "cluster int, at int, total long, n long")
    sums = sums.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    centroids = centroids.copy()
    for row in sums.collect():
        centroids[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids, which move ``rounds`` times.

    A component x counts as floor(scale * x), so that results are exact and the same for every
    partitioning. Centroids start as the vectors whose id has the smallest hash. Each vector's inner
    products with all centroids are stored beside it; when centroids move, only the components
    that changed are multiplied. Every round is written, so a lost executor repeats part of one round.

    Returns for each vector ``vec_id``, ``cluster`` (ties go to the smaller number), ``distance``
    (squared), its sum over the cluster and over all vectors (``cluster_inertia``, ``inertia``), and
    ``centroid_sha256``, the hash of the centroid's numbers joined by commas. Vectors take no part
    if they are null, do not have ``width`` components or hold a null, non-finite or huge number
    (see :func:`~panelspark.llm.whole_vectors.whole_vectors`). Repeated rows count each; rows with a
    null id are assigned, and start a centroid only if there are too few others. With fewer vectors
    than ``clusters`` there are as many centroids as vectors; an empty table gives no rows. Other
    columns are not returned.
    """
    out = new_run_dir(vectors.sparkSession, "vector_clusters")
    rows = written(whole_vectors(vectors.filter(F.size("embedding") == width), scale), os.path.join(out, "numbers"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "numbers").limit(clusters).select("numbers").collect()
    centroids = np.array([row["numbers"] for row in first], np.int64).reshape(-1, width)
    if not first:
        centroids = np.zeros((1, width), np.int64)
    state = written(rows.mapInArrow(_assign(np.zeros_like(centroids), centroids), STATE), os.path.join(out, "round-0"))
    for k in range(1, rounds + 1):
        moved = moved_centroids(state, centroids)
        state = written(state.mapInArrow(_assign(centroids, moved), STATE), os.path.join(out, f"round-{k}"))
        centroids = moved

    spread = state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    spread = {row["cluster"]: int(row["inertia"]) for row in spread}  # a row for each centroid
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = F.array(*[F.lit(spread.get(k, 0)).cast("long") for k in range(len(centroids))])
    return state.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(of_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, names)), F.col("cluster")).alias("centroid_sha256"),
    )
