"""Reports on scales and demographics against plain Python, on rows made up for the tests."""

import os
import random
import statistics
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from panelspark import config as C
from panelspark.plans import scores
from panelspark.plans.merged import merged_names
from panelspark.plans.reports import count_alike, describe_sample, untranslated
from panelspark.plans.scores import biased_items, complete_respondents, reliability
from panelspark.sources.tables import written

MEMBER = "dataset string, late boolean, sub_id long"


@pytest.fixture(scope="module")
def scales(spark, tmp_path_factory):
    """Answers to two scales; dataset C collected one item less, D has nobody complete and E equal scores."""
    draw = random.Random(1)
    answers, flagged = [], []
    for dataset in "ABCDE":
        for i in range(60):
            flagged.append((dataset, False, i, 1 if i % 10 == 0 else None))
            for n in range(1, 4 if dataset == "C" else 5):
                x = draw.choice([1, 2, 3, 4, 5, 5, 99]) if dataset != "E" else 3 if i else None
                if not (dataset == "D" and n == 1 + i % 4) and x:
                    answers.append((dataset, False, i, f"MLQ_{n}", float(x)))
            answers.append((dataset, False, i, "FTOS_x", 7.0))
            answers.append((dataset, False, i, "BRS_1", 2.0))
    cleaned = SimpleNamespace(
        answers=spark.createDataFrame(answers, f"{MEMBER}, item string, x double"),
        flagged=spark.createDataFrame(flagged, f"{MEMBER}, failed_rule long"),
    )
    found, people = complete_respondents(cleaned, str(tmp_path_factory.mktemp("scores")))
    rows = {}
    for dataset, _, i, item, x in answers:
        if item.startswith("MLQ") and i % 10 and x <= 7:
            rows.setdefault(dataset, {}).setdefault(i, {})[item] = x
    whole = {d: [p for p in of.values() if len(p) == (3 if d == "C" else 4)] for d, of in rows.items()}
    return found, people, whole


def test_patterns_are_matched_against_names_not_against_answers(spark, tmp_path, monkeypatch, capsys):
    plans = {}

    def explained(df, path):
        df.explain()
        plans[os.path.basename(path)] = capsys.readouterr().out
        return written(df, path)

    monkeypatch.setattr(scores, "written", explained)
    rows = [("A", False, i, f"MLQ_{n}", 3.0) for i in range(3) for n in (1, 2)]
    cleaned = SimpleNamespace(
        answers=spark.createDataFrame(rows, f"{MEMBER}, item string, x double"),
        flagged=spark.createDataFrame([("A", False, i, None) for i in range(3)], f"{MEMBER}, failed_rule long"),
    )
    found, people = complete_respondents(cleaned, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("A", "MLQ", ["MLQ_1", "MLQ_2"])] and people.count() == 3
    plan = plans["complete_respondents"]
    assert "Join" in plan and "RLIKE" not in plan and "regexp" not in plan


def test_reliability(scales):
    found, people, whole = scales
    got = {r.dataset: r for r in reliability(found, people).collect()}
    assert set(got) == set("ABCDE") and {r.scale for r in got.values()} == {"MLQ"}
    assert (got["D"].n, got["D"].mean_score, got["D"].sd_score, got["D"].alpha) == (0, None, None, None)
    assert (got["E"].n, got["E"].mean_score, got["E"].sd_score, got["E"].alpha) == (54, 12, 0, None)
    for d in "ABC":
        x = np.array([[v for _, v in sorted(p.items())] for p in whole[d]])
        k, score = x.shape[1], x.sum(axis=1)
        alpha = k / (k - 1) * (1 - x.var(axis=0, ddof=1).sum() / score.var(ddof=1))
        assert (got[d].k, got[d].n) == (k, len(x))
        assert (got[d].mean_score, got[d].sd_score, got[d].alpha) == pytest.approx((score.mean(), score.std(ddof=1), alpha))


def test_one_complete_respondent(scales):
    found, people, _ = scales
    one = reliability(found, people.filter("dataset = 'A'").limit(1))
    row = one.filter("dataset = 'A'").first()
    assert row.n == 1 and row.mean_score is not None and row.sd_score is None and row.alpha is None


def test_biased_items(scales):
    _, people, whole = scales
    expected = {}
    for d in "ABE":
        others = [p for o in "ABE" if o != d for p in whole[o]]
        matched = [(p, [o for o in others if sum(o.values()) == sum(p.values())]) for p in whole[d]]
        matched = [(p, o) for p, o in matched if o]
        for item in (f"MLQ_{n}" for n in range(1, 5)):
            if matched:
                own = statistics.fmean(p[item] for p, _ in matched)
                expected[d, item] = (len(matched), own, statistics.fmean(statistics.fmean(o[item] for o in os) for _, os in matched))
    got = {(r.dataset, r["item"]): (r.n_matched, r.item_mean, r.expected_mean) for r in biased_items(people).collect()}
    assert len(got) >= 8 and set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


PEOPLE = MEMBER + (
    ", source_country string, gender_v1 string, gender_v2 string, age int, nationality string, citizen int, education double, education_nl double, education_sk double"
    ", gender_v1_original string, gender_v2_original string, nationality_original string, origin_original string, occupation_sk_original string"
)


@pytest.fixture(scope="module")
def people(spark):
    draw, rows = random.Random(2), []
    for i in range(150):
        first = draw.choice(["Female", "Male", "990", "999", "x"])
        second = draw.choice(["Female", "Male", "999", "Other"]) if first == "990" else "990"
        country = draw.choice(["IT", "US"])
        own = (first, second, draw.choice([20, 20, 31, 990, 999]), draw.choice(["Peru", "999"]), draw.choice([0, 1, 999]), draw.choice([1.0, 2.0, 990.0]), 990.0, draw.choice([990.0, 3.0]))
        texts = (draw.choice(["female", "Female ", "12"]), "990", draw.choice(["Perú", "peru", " PERU"]), draw.choice(["peru", "Chile"]), "990")
        for dataset in [f"{country}_1", f"{country}_2"][: 1 + (i % 9 == 0)]:
            rows.append((dataset, i % 2 == 0, i // 2, country, *own, *texts))
    return spark.createDataFrame(rows, PEOPLE), rows


def test_rows_that_fit_one_description(people):
    frame, rows = people
    missing = {"990", "999", 990, 991, 999}

    def about(r):
        return [None if v in missing else v for v in (r[5] if r[4] == "990" else r[4], *r[6:12])]

    expected = {}
    for r in rows:
        expected[r[:3]] = sum(s[3] == r[3] and all(a is None or b is None or a == b for a, b in zip(about(r), about(s), strict=True)) for s in rows)
    assert {tuple(r)[:3]: r.n_alike for r in count_alike(frame).collect()} == expected
    assert count_alike(frame.limit(0)).count() == 0


def test_sample_description(people):
    frame, rows = people
    got = {(r.source_country, r.dataset): r for r in describe_sample(frame).collect()}
    assert set(got) == {("IT", "IT_1"), ("IT", "IT_2"), ("US", "US_1"), ("US", "US_2"), ("IT", None), ("US", None), (None, None)}
    for (country, dataset), r in got.items():
        own = {s[1:3]: s for s in rows if country in (None, s[3]) and dataset in (None, s[0])}.values()
        gender = Counter(s[5] if s[4] == "990" else s[4] for s in own)
        ages = [s[6] for s in own if s[6] < 990]
        assert (r.n, r.n_female, r.n_male) == (len(own), gender["Female"], gender["Male"])
        assert (r.n_gender_unknown, r.n_gender_other) == (gender["990"] + gender["999"], gender["x"] + gender["Other"])
        assert (r.n_age, r.median_age) == (len(ages), statistics.median(ages))
        assert (r.mean_age, r.sd_age) == pytest.approx((statistics.fmean(ages), statistics.stdev(ages)))
        assert (r.n_citizens, r.n_foreigners) == (sum(s[8] == 1 for s in own), sum(s[8] == 0 for s in own))


def test_translation_gaps(spark, people):
    frame, rows = people
    entries = [(2, "gender", "female", "Female"), (3, "country", "PERU", "Peru!"), (1, "country", "Peru", "Peru"), (4, "country", "Chile", "Chile")]
    got = {(r.domain, r.text): r for r in untranslated(frame, spark.createDataFrame(entries, "entry_id long, domain string, source_text string, target_text string")).collect()}
    assert set(got) == {("gender", "Female "), ("country", "Perú"), ("country", "peru"), ("country", " PERU")}
    assert (got["gender", "Female "].suggestion, got["country", "Perú"].suggestion, got["country", " PERU"].suggestion) == ("Female", None, "Peru")
    said = [s for s in rows if "peru" in (s[14], s[15])]
    assert got["country", "peru"].n_people == len({s[1:3] for s in said}) and got["country", "peru"].datasets == sorted({s[0] for s in said})


def test_names_in_the_merged_table(spark):
    """Unregistered questions have none, and later items close the gap of one dataset."""
    rows = [(C.GAPPED_EXPORT, f"LPS_v1_{C.GAP_AT + 1}"), ("A", f"LPS_v1_{C.GAP_AT + 1}"), ("A", "unheard of")]
    names = merged_names(spark.createDataFrame([*rows, *rows], "dataset string, item string"))
    expected = {(*rows[0], f"LPS_v1_{C.GAP_AT}"), (*rows[1], rows[1][1])}
    assert {tuple(r) for r in names.collect()} == expected and names.count() == 2
