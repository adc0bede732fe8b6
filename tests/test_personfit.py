"""Person-fit statistics against values worked out with NumPy from the formulas, and
Guttman errors against brute-force pair counting."""

import itertools

import numpy as np
import pytest

from pyspark.sql import functions as F

from panelspark.config import Scale
from panelspark.operators import personfit
from panelspark.operators.personfit import chi2_critical, guttman, mahalanobis_complete, mahalanobis_partial, standardize
from panelspark.plans import personfit as plans

ROWS = [(2, 1, 0), (2, 2, 1), (1, 1, 0), (2, 0, 0), (1, 0, 0), (0, 1, 2), (2, 2, 0)]
G = [0, 0, 0, 1, 0, 7, 0]
Z = [-0.438, -0.438, -0.438, -0.055, -0.438, 2.245, -0.438]
D2 = [0.566, 2.835, 2.374, 3.335, 1.912, 4.566, 2.412]


def _frame(spark, rows, group="D"):
    data = [(i, group, [float(x) for x in r], list(range(1, len(r) + 1))) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "sub_id long, dataset string, xs array<double>, ns array<int>")


def test_chi_square_critical_values():
    expected = {2: 13.8155, 3: 16.2662, 4: 18.4668, 6: 22.4577, 10: 29.5883, 25: 52.6197}
    for k, v in expected.items():
        assert chi2_critical(k, 0.001) == pytest.approx(v, abs=1e-3)


def test_guttman_errors_and_z(spark):
    g = standardize(guttman(_frame(spark, ROWS), "dataset"), "dataset", "g", 2.0)
    got = sorted((r["sub_id"], r["g"], round(r["z"], 3), r["flagged"]) for r in g.collect())
    assert [x[1] for x in got] == G
    assert [x[2] for x in got] == Z
    assert [x[3] for x in got] == [False] * 5 + [True, False]


def test_mahalanobis_distances(spark):
    md = mahalanobis_complete(_frame(spark, ROWS), "dataset", 3, 0.001)
    got = sorted((r["sub_id"], r["d2"], r["md_flag"]) for r in md.collect())
    assert [x[1] for x in got] == D2
    assert not any(x[2] for x in got)


def test_singular_covariance_flags_nobody(spark):
    rows = [(1, 2, 3), (2, 4, 6), (3, 6, 9), (4, 8, 12)]
    md = mahalanobis_complete(_frame(spark, rows), "dataset", 3, 0.001)
    assert all(r["d2"] is None and not r["md_flag"] for r in md.collect())


def _brute_force_guttman(levels: np.ndarray) -> list[int]:
    n, k = levels.shape
    ncat = int(levels.max() - levels.min() + 1)
    steps = [(j, c) for j in range(k) for c in range(1, ncat)]
    passed = {s: int((levels[:, s[0]] >= s[1]).sum()) for s in steps}
    order = sorted(steps, key=lambda s: (-passed[s], s[0], s[1]))
    out = []
    for row in levels:
        p = [row[j] >= c for j, c in order]
        out.append(sum(1 for a, b in itertools.combinations(range(len(p)), 2) if not p[a] and p[b]))
    return out


def test_guttman_matches_pair_counting_on_random_patterns(spark):
    rng = np.random.default_rng(7)
    levels = rng.integers(0, 4, size=(60, 5))
    g = guttman(_frame(spark, [tuple(int(v) for v in r) for r in levels]), "dataset")
    got = [r["g"] for r in g.orderBy("sub_id").collect()]
    assert got == _brute_force_guttman(levels - levels.min())


def test_partial_rows_use_rows_answering_their_items(spark):
    rng = np.random.default_rng(3)
    full = rng.integers(1, 6, size=(40, 4)).astype(float)
    rows = [[float(v) for v in r] for r in full]
    rows[0][3] = None
    data = [(i, "D", r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "sub_id long, dataset string, xs array<double>")
    got = {r["sub_id"]: r for r in mahalanobis_partial(df, "dataset", 4, 0.001).collect()}
    # Row 0 answered items 1-3: its comparison rows are all 40 rows on those items.
    sub = full[:, :3]
    mean = sub.mean(axis=0)
    inv = np.linalg.inv(np.cov(sub, rowvar=False))
    d = sub[0] - mean
    assert got[0]["n_items"] == 3
    assert got[0]["d2"] == pytest.approx(float(d @ inv @ d), rel=1e-9)
    # A complete row is compared with the 39 complete rows only.
    sub = full[1:]
    d = sub[0] - sub.mean(axis=0)
    assert got[1]["d2"] == pytest.approx(float(d @ np.linalg.inv(np.cov(sub, rowvar=False)) @ d), rel=1e-9)


def test_partial_scores_equal_brute_force(spark, monkeypatch):
    """Many patterns of gaps, two datasets, and patterns split between tasks."""
    monkeypatch.setattr(personfit, "CHUNK", 7)
    rng = np.random.default_rng(11)
    x = rng.integers(1, 8, size=(160, 5)).astype(float)
    x[rng.random(x.shape) < 0.2] = np.nan
    data = [(i, "AB"[i % 2], [None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(x)]
    rows = spark.createDataFrame(data, "sub_id long, dataset string, xs array<double>")
    got = {r.sub_id: r for r in mahalanobis_partial(rows, "dataset", 6, 0.001).collect()}
    there = ~np.isnan(x)
    for i in range(len(x)):
        own = there[i]
        if own.sum() < 2.5:
            assert i not in got
            continue
        others = x[i % 2 :: 2][there[i % 2 :: 2][:, own].all(axis=1)][:, own]
        expected = None
        if len(others) > own.sum():
            d = x[i, own] - others.mean(axis=0)
            expected = pytest.approx(float(d @ np.linalg.solve(np.atleast_2d(np.cov(others, rowvar=False)), d)), rel=1e-8)
        assert got[i].d2 == expected and got[i].n_items == own.sum()


def test_moments_of_two_deliveries_add_up(spark):
    rows = _frame(spark, ROWS)
    parts = [personfit.moments_by_key(rows.filter(c), ["dataset"], 3) for c in ("sub_id < 3", "sub_id >= 3")]
    merged = personfit.merge_moments(parts[0].union(parts[1]), ["dataset"], 3)
    assert merged.collect() == personfit.moments_by_key(rows, ["dataset"], 3).collect()


@pytest.fixture(scope="module")
def votes(spark):
    """Answers made up for three scales; the last respondent answers all of them against the trend."""
    rng = np.random.default_rng(4)
    scales = [Scale(name, f"^{name}_([0-9]+)$", 4) for name in ("FTOS", "LPS", "MLQ")]
    people = []
    for i in range(80):
        easy = [[6, 5, 3, 2], [2, 3, 5, 6]][i == 79]
        answers = [[float(np.clip(v + rng.integers(-1, 2), 1, 7)) for v in easy] for _ in scales]
        people.append((i, "D", *[(4, [1, 2, 3, 4], xs, 4) if i or s else (4, [1, 2, 3, 4], [None] * 4, 0) for s, xs in enumerate(answers)]))
    profile = "struct<k:int,ns:array<int>,xs:array<double>,n_answered:int>"
    return spark.createDataFrame(people, "sub_id long, export_name string, " + ", ".join(f"p_{s.name} {profile}" for s in scales)), scales


def test_votes_across_scales(votes, monkeypatch):
    prof, scales = votes
    monkeypatch.setattr(plans, "profiles", lambda *_: prof)
    monkeypatch.setattr(plans, "Tables", lambda *_: None)
    flags = plans.all_scale_fits(prof, scales).toPandas()
    assert len(flags) == 239  # one respondent skipped one scale
    for job, flag, dropped in (
        (plans.filter_mahalanobis, flags.md_flag, lambda hits, n: hits / n > 0.5),
        (plans.filter_guttman, flags.g_flag, lambda hits, n: hits / n > 0.5),
        (plans.filter_atypical_count, flags.md_flag | flags.g_flag, lambda hits, n: hits >= 2),
    ):
        hits = flag.groupby(flags.sub_id).agg(["sum", "count"])
        got = job(None, None).toPandas().set_index("sub_id").sort_index()
        assert (got.dropped == dropped(hits["sum"], hits["count"])).all()
    assert got.dropped[79] and got.dropped.sum() < 10
    strict = plans.all_scale_fits(prof, scales, ratio=4.0).toPandas()
    hits = (strict.md_flag | strict.g_flag).groupby(strict.sub_id).agg(["sum", "count"])
    got = plans.filter_atypical_ratio(None, None).toPandas().set_index("sub_id").sort_index()
    assert (got.dropped == (hits["sum"] / hits["count"] > 0.5) & (hits["sum"] >= 2)).all() and (got.usable == hits["count"]).all()


def test_steps_that_nobody_passes(spark):
    """The last item is always answered lowest, so it has no steps."""
    levels = np.array([[0, 2, 0], [1, 0, 0], [2, 1, 0], [2, 2, 0]])
    g = guttman(_frame(spark, levels.tolist()).withColumn("sub_id", F.struct("sub_id")), "dataset")
    assert [r["g"] for r in g.orderBy("sub_id").collect()] == _brute_force_guttman(levels)
