"""The current answer of each submission to each question."""

import datetime

from panelspark.operators import answers as A
from panelspark.operators.answers import ANSWER_COLUMNS, current_answers
from panelspark.sources.tables import stored

EARLY, LATE = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)


def test_latest_answer_wins_and_repeats_count_once(spark, capsys):
    rows = [
        (1, "A", "X_1", 5.0, None, EARLY),
        (1, "A", "X_1", 2.0, "b", LATE),
        (1, "A", "X_1", 2.0, "b", LATE),
        (1, "A", "X_1", 2.0, None, LATE),
        (1, "A", "X_1", None, "z", LATE),
        (1, "A", "x_1", None, None, EARLY),
        (2, "A", "X_1", None, None, EARLY),
        (2, "A", "X_1", None, None, EARLY),
    ]
    answers = spark.createDataFrame(rows, "sub_id long, export_name string, item string, value double, value_label string, answered_at timestamp")
    found = current_answers(answers)
    assert found.columns == [*ANSWER_COLUMNS, "n_versions"]
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort ") == 1 and "Aggregate" not in plan  # rows are held once
    got = {(r.sub_id, r.item): (r.value, r.value_label, r.n_versions) for r in found.collect()}
    assert got == {(1, "X_1"): (2.0, "b", 4), (1, "x_1"): (None, None, 1), (2, "X_1"): (None, None, 1)}
    assert found.count() == 3


def test_stored_tables_are_read_by_column(spark, capsys):
    rows = stored(spark.createDataFrame([(1, "a", [2.0])], "sub_id long, item string, xs array<double>"))
    assert [tuple(r) for r in rows.collect()] == [(1, "a", [2.0])]
    rows.select("item").explain()
    assert "ReadSchema: struct<item:string>" in capsys.readouterr().out


def test_more_answers_take_more_tasks(spark, monkeypatch):
    """A task sorts no more answers of a large table than of a small one."""
    rows = spark.range(2000).selectExpr("id AS sub_id", "'A' AS export_name", "'X_1' AS item", "1.0D AS value", "'' AS value_label", "timestamp_seconds(0) AS answered_at")
    monkeypatch.setattr(A, "ANSWERS_PER_TASK", 20)
    found = current_answers(rows)
    assert found.rdd.getNumPartitions() == 100 and found.count() == 2000
