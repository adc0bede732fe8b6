"""The configured screen on small tables made up for these tests."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Row

from panelspark import config as C
from panelspark.plans.cohorts import member_answers, rule_counts, scale_answers, screen_members

RULE = "rule_order long, kind string, rule_name string, items array<string>, only_datasets array<string>, except_datasets array<string>, min_seconds double"
RULES = [
    (1, "missing", "no scale", ["S_[0-9]+"], None, None, None),
    (2, "constant", "constant", ["S_[0-9]+"], None, ["B"], None),
    (3, "attention", "first check", ["S_x"], None, None, None),
    (4, "attention", "second check", ["T_x"], None, None, None),
    (5, "speed", "too fast", None, ["A"], None, 600.0),
    (6, "zigzag", "zigzag", ["S_[0-9]+"], None, None, None),
    (7, "roster", "not listed", None, ["A"], None, None),
    (8, "unheard of", "nothing", ["S_1"], None, None, None),
]
#: Per respondent: answers to S_1 .. S_4, the two checks, seconds, code, and the rule it should fail.
PEOPLE = {
    1: ([1, 2, 2, 4], 7, 7, 900, "k", None),
    2: ([None] * 4, 7, 7, 900, "k", 1),
    3: ([3, 3, 3, 3], 7, 7, 900, "k", 2),
    4: ([1, 2, 3, 3], 5, 7, 900, "k", 3),
    5: ([1, 2, 3, 3], 7, 1, 900, "k", 4),
    6: ([1, 2, 3, 3], 7, 7, 599, "k", 5),
    7: ([3, 4, 3, 4], 7, None, 600, "k", 6),
    8: ([1, 2, 3, 3], None, 7, 900, "other", 7),
    9: ([3, 3, 3, None], 7, 7, 900, "K ", None),
    # Those who fail the first check do not count for the usual answer to the second one.
    10: ([1, 2, 3, 1], 5, 1, 900, "k", 3),
    11: ([1, 2, 3, 1], 5, 1, 900, "k", 3),
    12: ([1, 2, 3, 1], 5, 1, 900, "k", 3),
    13: ([1, 2, 3, 1], 7, 7, None, "k", 5),
}


@pytest.fixture(scope="module")
def flagged(spark, tmp_path_factory):
    rules = spark.createDataFrame(RULES, RULE).collect()
    answer = "dataset string, late boolean, sub_id long, export_name string, item string, value double, value_label string, x double"
    people, answers = [], []
    for dataset in "AB":
        for sub_id, (xs, first, second, seconds, code, _) in PEOPLE.items():
            people.append((dataset, False, sub_id, "E", 0, seconds, "30", code, "b", "c"))
            given = {**{f"S_{n}": x for n, x in enumerate(xs, 1)}, "S_x": first, "T_x": second}
            answers += [(dataset, False, sub_id, "E", item, x and float(x), None, x and float(x)) for item, x in given.items()]
    columns = "dataset string, late boolean, sub_id long, export_name string, start int, seconds int, age_text string, id_code_1 string, id_code_2 string, id_code_3 string"
    members = spark.createDataFrame(people, columns)
    members = members.selectExpr("*", "timestamp_seconds(start) AS startdate", "timestamp_seconds(seconds) AS submitdate")
    tables = SimpleNamespace(
        spark=spark,
        exports=spark.createDataFrame([("E", 2024)], "export_name string, submission_year int"),
        roster=spark.createDataFrame([("K", "B", "C", "30.0")], "id_code_1 string, id_code_2 string, id_code_3 string, age string"),
    )
    out = str(tmp_path_factory.mktemp("screen"))
    return screen_members(tables, members, spark.createDataFrame(answers, answer), rules, out), rules


def test_first_failed_rule(flagged):
    found = {(r.dataset, r.sub_id): r.failed_rule for r in flagged[0].collect()}
    assert {k: found["A", k] for k in PEOPLE} == {k: p[-1] for k, p in PEOPLE.items()}
    skipped = {2: None, 5: None, 7: None}
    assert {k: found["B", k] for k in PEOPLE} == {k: skipped.get(p[-1], p[-1]) for k, p in PEOPLE.items()}


def test_counts_add_up_with_zeros(flagged):
    counts = [r for r in rule_counts(*flagged).orderBy("rule_order").collect() if r.dataset == "A"]
    assert [r.removed for r in counts] == [1, 1, 4, 1, 2, 1, 1, 0]
    assert counts[-1] == Row(dataset="A", initial_n=13, rule_order=8, rule_name="nothing", removed=0, remaining=2)


def test_scale_records_are_shuffled_not_answers(spark, capsys):
    rows = [(1, "S_10", 4.0), (1, "S_2", 3.0), (1, "S_x", 9.0), (2, "S_10", 5.0), (2, "S_2", None), (2, "S_x", None)]
    answers = spark.createDataFrame([("A", False, i, item, x, None, x) for i, item, x in rows], "dataset string, late boolean, sub_id long, item string, value double, value_label string, x double")
    items = spark.createDataFrame([("A", "S_10", 0), ("A", "S_2", 0), ("A", "S_x", 0), ("A", "S_x", 1)], "dataset string, item string, scale int")
    found = scale_answers(answers, items)
    found.explain()
    assert "REPARTITION" not in capsys.readouterr().out
    got = {(r.sub_id, r.scale): (r["size"], r.given, r.xs, r.ns, r.control) for r in found.collect()}
    assert got == {
        (1, 0): (3, 3, [9.0, 3.0, 4.0], [None, 2, 10], 9.0),
        (1, 1): (1, 1, [9.0], [None], 9.0),
        (2, 0): (3, 1, [5.0], [10], 5.0),
        (2, 1): (1, 0, [], [], None),
    }


def test_vote_before_a_check(spark, tmp_path):
    """A vote on atypical patterns that comes first takes its members out of the check's usual answer."""
    rules = [
        (1, "atypical_count", "vote", ["S_[0-9]+", "U_[0-9]+"], None, None, None),
        (2, "attention", "check", ["S_x"], None, None, None),
        (3, "atypical_count", "no such scale", ["V_[0-9]+"], None, None, None),
    ]
    answers, people = [], range(40)
    for i in people:  # the last four answer against the trend of all others
        against = i >= 36
        given = [1, 2, 6, 7] if against else [7 - i % 2, 6 - i % 3 // 2, 2 - i % 5 // 4, 1 + i % 7 // 6]
        given = {f"{scale}_{n}": x for scale in "SU" for n, x in enumerate(given, 1)}
        # Without the vote 5 and 7 would tie, and the smaller answer would count as the usual one.
        given["S_x"] = 5 if against or i < 16 else 7
        answers += [("A", False, i, "E", item, float(x), None, float(x)) for item, x in given.items()]
    members = spark.createDataFrame([("A", False, i, "E", "30", "a", "b", "c") for i in people], "dataset string, late boolean, sub_id long, export_name string, age_text string, id_code_1 string, id_code_2 string, id_code_3 string")
    members = members.selectExpr("*", "timestamp_seconds(0) AS startdate", "timestamp_seconds(900) AS submitdate")
    tables = SimpleNamespace(
        spark=spark,
        exports=spark.createDataFrame([("E", 2024)], "export_name string, submission_year int"),
        roster=spark.createDataFrame([], "id_code_1 string, id_code_2 string, id_code_3 string, age string"),
    )
    answers = spark.createDataFrame(answers, "dataset string, late boolean, sub_id long, export_name string, item string, value double, value_label string, x double")
    got = screen_members(tables, members, answers, spark.createDataFrame(rules, RULE).collect(), str(tmp_path / "out"))
    assert {r.sub_id: r.failed_rule for r in got.collect()} == {i: 1 if i >= 36 else 2 if i < 16 else None for i in people}


def test_questions_get_their_names_by_a_join(spark, capsys):
    row = "sub_id long, export_name string, item string, value double, value_label string, answered_at timestamp"
    answers = spark.createDataFrame([(1, "E", "FTOS_FTOS2", 3.0, None, None), (1, "E", "other", None, "A4", None)], row)
    exports = spark.createDataFrame([("E", "v1")], "export_name string, scale_version string")
    members = spark.createDataFrame([("D", False, 1)], "dataset string, late boolean, sub_id long")
    found = member_answers(SimpleNamespace(answers=answers, late_answers=answers.limit(0), exports=exports), members)
    assert {(r.item, r.x) for r in found.collect()} == {("FTOS_v1_2", 3.0), ("other", 4.0)}
    found.explain()
    assert "FTOS_" not in capsys.readouterr().out  # no pattern is matched against answers
