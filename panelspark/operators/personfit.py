"""Person-fit statistics: Mahalanobis distance, polytomous Guttman errors, z-scores.

Fit small, score in place. Each model is fitted from additive moments (counts, sums,
cross-products, step pass counts) computed by aggregates with map-side combining, so a
dataset holding a third of all rows never sends its raw rows to one task. The fitted
models have one row per dataset and scale (or pattern of answered items). Respondents are
scored in Arrow batches: the rows of one model in a batch take one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from panelspark.sources.tables import new_run_dir, written

#: Respondents with one pattern of answered items that one task scores at most.
CHUNK = 100_000


# ---------------------------------------------------------------- chi-square cut-offs


def chi2_upper_tail(x: float, k: int) -> float:
    """P(X > x) for a chi-square variable with integer k degrees of freedom."""
    if x <= 0:
        return 1.0
    h = x / 2.0
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= h / i
            total += term
        return math.exp(-h) * total
    total = math.erfc(math.sqrt(h))
    term = math.exp(-h) * math.sqrt(h) / math.gamma(1.5)
    for i in range(1, (k - 1) // 2 + 1):
        total += term
        term *= h / (i + 0.5)
    return total


@lru_cache(maxsize=None)
def chi2_critical(k: int, p: float) -> float:
    """The x with upper tail p, by bisection (the tail decreases in x)."""
    lo, hi = 0.0, 10.0
    while chi2_upper_tail(hi, k) > p:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if chi2_upper_tail(mid, k) > p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def critical_map(max_k: int, p: float) -> Column:
    items = []
    for k in range(1, max_k + 1):
        items += [F.lit(k), F.lit(chi2_critical(k, p))]
    return F.create_map(*items)


# ---------------------------------------------------------------- z-scores


def standardize(df: DataFrame, group: str, value: str, threshold: float = 2.0) -> DataFrame:
    """z = (value - group mean) / group sample SD; a zero or undefined SD gives z null.
    ``flagged`` is abs(z) > threshold. The group statistics are one small aggregate
    broadcast back, never a window over a whole group."""
    stats = df.groupBy(group).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
    sd = F.col("_sd")
    z = F.when(sd.isNotNull() & (sd > 0) & ~F.isnan(sd), (F.col(value) - F.col("_mean")) / sd)
    return (
        df.join(F.broadcast(stats), group, "left")
        .withColumn("z", z)
        .withColumn("flagged", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)))
        .drop("_mean", "_sd")
    )


# ---------------------------------------------------------------- moments


def _pairs(kmax: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(1, kmax + 1) for j in range(i, kmax + 1)]


def answer_matrix(xs: pa.ListArray, kmax: int) -> np.ndarray:
    """The first ``kmax`` answers of each row; NaN where there is none."""
    offsets = np.asarray(xs.offsets)
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    cols = np.arange(offsets[-1] - offsets[0]) - np.repeat(offsets[:-1] - offsets[0], lengths)
    keep = cols < kmax
    x = np.full((len(lengths), kmax), np.nan)
    x[rows[keep], cols[keep]] = xs.flatten().to_numpy(zero_copy_only=False)[keep]
    return x


def _partial_moments(keys: list[str], kmax: int):
    """Per Arrow batch: the count, greatest length, sums and upper-triangle cross-products of ``xs``
    for each key, as matrix products (missing positions count as 0, so they drop out of
    every sum). Only the running totals are kept; one row per key is emitted at the end
    of the partition."""
    iu = np.triu_indices(kmax)

    def run(batches):
        totals: dict[tuple, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.nan_to_num(answer_matrix(batch.column("xs"), kmax))
            lengths = pc.list_value_length(batch.column("xs")).to_numpy(zero_copy_only=False)
            table = pa.Table.from_batches([batch]).select(keys).append_column("_row", pa.array(np.arange(len(x))))
            for g in table.group_by(keys).aggregate([("_row", "list")]).to_pylist():
                own = np.array(g["_row_list"])
                xg = x[own]
                t = totals.setdefault(tuple(g[k] for k in keys), [0, 0, np.zeros(kmax), np.zeros((kmax, kmax))])
                t[0] += len(xg)
                t[1] = max(t[1], int(lengths[own].max()))
                t[2] += xg.sum(axis=0)
                t[3] += xg.T @ xg
        if totals:
            out = {k: pa.array([key[i] for key in totals], table.schema.field(k).type) for i, k in enumerate(keys)}
            out["n"] = [t[0] for t in totals.values()]
            out["k"] = pa.array([t[1] for t in totals.values()], pa.int32())
            out["s"] = [t[2].tolist() for t in totals.values()]
            out["c"] = [t[3][iu].tolist() for t in totals.values()]
            yield pa.RecordBatch.from_pydict(out)

    return run


def moments_by_key(rows: DataFrame, keys: list[str], kmax: int) -> DataFrame:
    """Count ``n``, greatest length ``k``, sums ``s`` and cross-products ``c`` of ``xs`` per key, for
    positions 1..kmax.

    Each partition reduces its rows to one row per key with NumPy matrix products over
    Arrow batches, so only (keys x partitions) small rows are shuffled and summed; a key
    holding a third of all rows costs no more than any other.
    """
    key_fields = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_fields}, n long, k int, s array<double>, c array<double>"
    return merge_moments(rows.select(*keys, "xs").mapInArrow(_partial_moments(keys, kmax), schema), keys, kmax)


def merge_moments(moments: DataFrame, keys: list[str], kmax: int) -> DataFrame:
    """Add up moments of different rows, such as those of two deliveries, per key."""
    return moments.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.max("k").alias("k"),
        F.array(*[F.sum(F.get("s", F.lit(i))) for i in range(kmax)]).alias("s"),
        F.array(*[F.sum(F.get("c", F.lit(i))) for i in range(len(_pairs(kmax)))]).alias("c"),
    )


def _fit(n: int, positions: list[int], s: np.ndarray, c: np.ndarray, kmax: int, rank_tol: float = 1e-9) -> tuple[list, list] | None:
    """The mean and the inverse covariance of some positions, from their moments."""
    k = len(positions)
    if n <= k or n < 2 or not k:
        return None
    square = np.zeros((kmax, kmax))
    square[np.triu_indices(kmax)] = c
    square += np.triu(square, 1).T
    mean = s[positions] / n
    cov = (square[np.ix_(positions, positions)] - n * np.outer(mean, mean)) / (n - 1)
    scale = max(float(np.abs(cov).max()), 1e-300)
    if np.linalg.matrix_rank(cov / scale, tol=rank_tol) < k:
        return None
    return mean.tolist(), np.linalg.inv(cov).ravel().tolist()


def fit_models(moments: DataFrame, keys: list[str], kmax: int) -> DataFrame:
    """Mean and inverse covariance per key (one small row each), fitted with NumPy on
    executors. If there is a column ``mask``, it selects the positions (bit i = position i + 1),
    else the first k are used. A singular covariance or too few rows gives a null ``mean``: no
    pseudo-inverse is used."""

    def run(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            out = table[[*keys, "n"]].copy()
            masks = table["mask"] if "mask" in table else [(1 << int(k)) - 1 for k in table["k"]]
            picked = [[i for i in range(kmax) if (int(m) >> i) & 1] for m in masks]
            fits = [_fit(*row, kmax) or (None, None) for row in zip(table["n"], picked, table["s"], table["c"], strict=True)]
            out["k"] = [len(p) for p in picked]
            out["mean"], out["inv"] = [f[0] for f in fits], [f[1] for f in fits]
            yield out

    key_fields = ", ".join(f"`{k}` {moments.schema[k].dataType.simpleString()}" for k in keys)
    return moments.mapInPandas(run, f"{key_fields}, n long, k int, mean array<double>, inv array<double>")


def answered_mask(xs: Column) -> Column:
    """Bit i set when position i + 1 of ``xs`` is answered."""
    bits = F.transform(xs, lambda x, i: F.when(x.isNotNull(), F.pow(F.lit(2), i).cast("long")).otherwise(0))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda total, bit: total + bit)


# ---------------------------------------------------------------- Mahalanobis


def square_distances(x: np.ndarray, mean: list[float], inverse: list[float]) -> np.ndarray:
    """(x - mean)' inverse (x - mean) for each row of ``x``."""
    d = x - np.array(mean)
    return ((d @ np.array(inverse).reshape(d.shape[1], -1)) * d).sum(axis=1)


@dataclass
class Steps:
    """The steps of one group's items: answers count from ``low`` on, up to ``top`` levels above it, and
    ``ranks`` holds for each position and level the sum of the ranks of the steps passed."""

    low: float
    top: int
    ranks: np.ndarray

    def errors(self, x: np.ndarray) -> np.ndarray:
        """Guttman errors of complete rows."""
        levels = np.minimum(np.rint(x - self.low).astype(np.int64), self.top)
        passed, known = levels.sum(axis=1), len(self.ranks)  # nobody passes a step of the items after these
        return self.ranks[np.arange(known), levels[:, :known]].sum(axis=1) - passed * (passed + 1) // 2


def score_rows(rows: DataFrame, group: str, kmax: int, models: dict[str, Row], steps: dict[str, Steps] | None = None) -> DataFrame:
    """Add ``k``, ``d2`` and ``g`` to complete rows of the groups in ``models``.

    ``d2`` is the squared distance from the group's mean, null without a fitted model; ``g`` counts
    Guttman errors, null without ``steps``. Both are a few rows for each dataset and scale and
    travel with the tasks, so respondents are neither shuffled nor joined.
    """
    steps = steps or {}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, names = answer_matrix(batch.column("xs"), kmax), batch.column(group).dictionary_encode()
            codes = pc.fill_null(names.indices, -1).to_numpy(zero_copy_only=False)
            k, d2, g = np.full(len(x), -1, np.int32), np.full(len(x), np.nan), np.full(len(x), -1, np.int64)
            for code, name in enumerate(names.dictionary.to_pylist()):
                if name in models:
                    own, model = codes == code, models[name]
                    k[own] = model["k"]
                    if model["mean"] is not None:
                        d2[own] = square_distances(x[own, : model["k"]], model["mean"], model["inv"])
                    if name in steps:
                        g[own] = steps[name].errors(x[own, : model["k"]])
            there = pa.array(k >= 0)
            scores = [pa.array(k), pa.array(d2, mask=np.isnan(d2)), pa.array(g, mask=g < 0)]
            yield pa.record_batch([*batch.columns, *scores], names=[*batch.schema.names, "k", "d2", "g"]).filter(there)

    new = [StructField("k", IntegerType()), StructField("d2", DoubleType()), StructField("g", LongType())]
    return rows.mapInArrow(run, StructType([*rows.schema.fields, *new]))


def group_models(rows: DataFrame, group: str, kmax: int) -> dict[str, Row]:
    """The model of each group (a dataset, or a scale of one) over its complete rows."""
    return {m[group]: m for m in fit_models(moments_by_key(rows, [group], kmax), [group], kmax).collect()}


def distance_flag(kmax: int, p: float, ratio: float | None = None) -> Column:
    """Whether ``d2`` is beyond the critical value for ``k`` items and, if given, ``ratio`` per item."""
    flag = F.col("d2") > F.try_element_at(critical_map(kmax, p), F.col("k"))
    if ratio is not None:
        flag = flag & (F.col("d2") / F.col("k") > ratio)
    return F.coalesce(flag, F.lit(False))


def mahalanobis_complete(
    rows: DataFrame, group: str, kmax: int, p: float, ratio: float | None = None, round_to: int | None = 3
) -> DataFrame:
    """Score complete rows (``xs`` of length ``k``) against their group's mean and
    sample covariance. Adds ``d2`` (null when the fit fails) and ``md_flag``."""
    scored = score_rows(rows, group, kmax, group_models(rows, group, kmax)).drop("g")
    if round_to is not None:
        scored = scored.withColumn("d2", F.bround("d2", round_to))
    return scored.withColumn("md_flag", distance_flag(kmax, p, ratio))


def _sum_supersets(bits: int, part: str, wanted: str):
    """Per value of ``part``, ``bits`` bits of a pattern, the sum of ``m`` over the rows whose part holds
    at least the same bits; for the ``wanted`` values. One addition for each bit, all values at once."""

    def run(table: pa.Table) -> pa.Table:
        values = table["m"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        sums = np.zeros((1 << bits, values.shape[1]))
        np.add.at(sums, table[part].to_numpy(), values)
        every = np.arange(1 << bits)
        for i in range(bits):
            without = every[(every >> i) & 1 == 0]
            sums[without] += sums[without | (1 << i)]
        asked = np.array(table[wanted][0].as_py(), np.int64)
        asked = asked[sums[asked, 0] > 0]
        first = table.slice(0, 1).take(pa.array(np.zeros(len(asked), np.int64)))
        first = first.set_column(first.schema.get_field_index(part), part, pa.array(asked))
        return first.set_column(first.schema.get_field_index("m"), "m", pa.array(list(sums[asked]), pa.list_(pa.float64())))

    return run


def superset_moments(patterns: DataFrame, keys: list[str], wanted: DataFrame, kmax: int) -> DataFrame:
    """The moments of all rows that answered at least the items of each ``wanted`` pattern.

    ``patterns`` has the moments of each ``mask`` that occurs. Masks are cut into two halves; sums over
    supersets are taken within the first half for each second half, then the other way round. A
    group so holds at most 2**(kmax/2) rows, and a pattern never meets its many subsets.
    """
    bits = (kmax + 1) // 2
    halves = {"low": F.col("mask").bitwiseAND((1 << bits) - 1), "high": F.shiftright("mask", bits)}
    asked = wanted.groupBy(*keys).agg(*[F.collect_set(c).alias(f"{name}s") for name, c in halves.items()])
    sums = patterns.select(*keys, *[c.alias(name) for name, c in halves.items()], F.concat(F.array(F.col("n").cast("double")), "s", "c").alias("m"))
    sums = sums.join(asked, keys)
    for part, other in (("low", "high"), ("high", "low")):
        sums = sums.groupBy(*keys, other).applyInArrow(_sum_supersets(bits, part, f"{part}s"), sums.schema)
    mask = (F.shiftleft("high", bits) + F.col("low")).alias("mask")
    sums = sums.select(*keys, mask, F.element_at("m", 1).cast("long").alias("n"), F.slice("m", 2, kmax).alias("s"), F.slice("m", kmax + 2, len(_pairs(kmax))).alias("c"))
    return sums.join(wanted, [*keys, "mask"], "left_semi")


def _score_pattern(kmax: int):
    """Score rows that answered the same items with the model of these items."""

    def run(rows: pa.Table, models: pa.Table) -> pa.Table:
        d2 = np.full(len(rows), np.nan)
        if len(rows) and len(models) and models["mean"][0].is_valid:
            answered = [i for i in range(kmax) if (rows["mask"][0].as_py() >> i) & 1]
            x = answer_matrix(rows["xs"].combine_chunks(), kmax)[:, answered]
            d2 = square_distances(x, models["mean"][0].as_py(), models["inv"][0].as_py())
        return rows.append_column("d2", pa.array(d2, pa.float64(), mask=np.isnan(d2)))

    return run


def mahalanobis_partial(rows: DataFrame, group: str, kmax: int, p: float, min_share: float = 0.5) -> DataFrame:
    """Score rows answering at least ``min_share`` of the items on the items each answered.

    For a row answering the set M, the comparison rows are all rows answering every item of M. One
    model is fitted per group and M, from the summed moments of the patterns that hold M. Rows are
    grouped by pattern for scoring; a pattern of many rows is split between tasks.
    """
    keys = [group, "kk", "mask"]
    rows = rows.withColumn("kk", F.size("xs")).withColumn("mask", answered_mask(F.col("xs")))
    patterns = moments_by_key(rows, keys, kmax).withColumn("pieces", F.ceil(F.col("n") / CHUNK))
    patterns = written(patterns, new_run_dir(rows.sparkSession, "answer_patterns"))
    enough = (F.bit_count("mask") >= F.col("kk") * F.lit(min_share)) & (F.col("kk") > 0)
    wanted = patterns.filter(enough).select(*keys, "pieces")
    models = fit_models(superset_moments(patterns, keys[:2], wanted, kmax), keys, kmax).join(wanted, keys)
    models = models.select(*keys, "mean", "inv", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    asked = rows.join(wanted, keys).withColumn("piece", F.pmod(F.xxhash64(*rows.columns), "pieces"))
    schema = StructType([*asked.schema.fields, StructField("d2", DoubleType())])
    scored = asked.groupBy(*keys, "piece").cogroup(models.groupBy(*keys, "piece")).applyInArrow(_score_pattern(kmax), schema)
    scored = scored.withColumn("k", F.bit_count("mask").cast("int")).withColumn("md_flag", distance_flag(kmax, p))
    return scored.withColumn("n_items", F.col("k")).drop("piece", "pieces")


# ---------------------------------------------------------------- Guttman errors


def group_steps(rows: DataFrame, group: str) -> dict[str, Steps]:
    """The steps of each group's items, over its complete rows (``xs`` with item numbers ``ns``).

    Answers are rebased on the group minimum over all complete rows and rounded; item j
    has steps "level >= c", c = 1..Ncat-1. Steps are ranked by how many rows pass them
    (most first, ties by item number then c). Groups with Ncat < 2 have none. What is collected
    has a row for each group, item and level.
    """
    stats = rows.groupBy(group).agg(F.min(F.array_min("xs")).alias("low"), F.max(F.array_max("xs")).alias("high"))
    answers = rows.select(group, F.posexplode(F.arrays_zip("ns", "xs")).alias("pos", "z"))
    answers = answers.groupBy(group, "pos", F.col("z.ns").alias("item"), F.col("z.xs").alias("x")).agg(F.count("*").alias("n"))
    # A level above the last step (a fractional maximum) passes every step.
    top = F.floor(F.col("high") - F.col("low")).cast("int")
    answers = answers.join(stats, group).withColumn("top", top).filter("top >= 1")
    answers = answers.withColumn("level", F.least(F.bround(F.col("x") - F.col("low")).cast("int"), "top"))
    passed = answers.filter("level >= 1").withColumn("c", F.explode(F.sequence(F.lit(1), "level")))
    passed = passed.groupBy(group, "low", "top", "pos", "item", "c").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("n"), "item", "c"))
    found: dict[str, Steps] = {}
    for r in passed.withColumn("rank", rank).orderBy(group, "pos", "c").collect():
        steps = found.setdefault(r[group], Steps(r.low, r.top, np.zeros((0, r.top + 1), np.int64)))
        if r.pos >= len(steps.ranks):
            steps.ranks = np.vstack([steps.ranks, np.zeros((r.pos + 1 - len(steps.ranks), r.top + 1), np.int64)])
        steps.ranks[r.pos, r.c :] += r["rank"]
    return found


def guttman(rows: DataFrame, group: str) -> DataFrame:
    """Polytomous Guttman errors ``g`` of complete rows: the pairs of steps where the one that more
    rows pass is failed and the other passed (see :func:`group_steps`). With s steps passed, G is
    the sum of their ranks minus s(s+1)/2. Groups whose answers are all equal give no rows."""
    steps = group_steps(rows, group)
    sizes = rows.filter(F.col(group).isin(*steps)).groupBy(group).agg(F.max(F.size("xs")).alias("k")).collect()
    models = {r[group]: Row(k=r.k, mean=None) for r in sizes}
    return score_rows(rows, group, max([r.k for r in sizes], default=1), models, steps).drop("d2", "k")
