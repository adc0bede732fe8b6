"""The split, clean and merge jobs end to end on the smallest tables, through files."""

import os

import pytest
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.plans import merge, split
from panelspark.plans.merged import own_questions, side_by_side


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Exports and respondents made up for the tests, in the columns of the given tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("answers", "roster", "corrections", "codebook", "translations", "late_respondents", "late_answers", "screen_rules"):
        spark.read.parquet(os.path.join(given, f"{name}.parquet")).limit(0 if "late" in name else 1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    exports = spark.read.parquet(os.path.join(given, "exports.parquet"))
    exports = exports.filter(F.col("export_name").isin("IT_518863", "NL_AUTO", "ZA_AUTO", C.INTL_EXPORT))
    exports.write.parquet(os.path.join(folder, "exports.parquet"))
    people = [
        (1, "IT_518863", "7", "it", None, 3.0, "a"),
        (2, "IT_518863", "8", "it", "Test", 3.0, None),
        (3, "IT_518863", "9", "it", None, -1.0, None),
        (4, "ZA_AUTO", "9", "en", None, -1.0, None),
        (5, C.INTL_EXPORT, "10", "es", None, 3.0, None),  # listed as a duplicate, outside the residual cohort
        (6, C.INTL_EXPORT, "10", "pt-BR", None, 3.0, None),  # the same in the residual cohort
        (6, C.INTL_EXPORT, "10", "pt-BR", None, 3.0, None),
        (7, C.INTL_EXPORT, "11", "pt-BR", None, 3.0, None),
    ]
    people = spark.createDataFrame(people, "sub_id long, export_name string, raw_id string, startlanguage string, ref string, lastpage double, caste string")
    columns = spark.read.parquet(os.path.join(given, "respondents.parquet")).schema
    people = people.select(*[F.col(f.name) if f.name in people.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
    people.write.parquet(os.path.join(folder, "respondents.parquet"))
    listed = spark.createDataFrame([(C.LISTED_ID_OFFSET + 10, C.INTL_EXPORT, None)], "listed_id long, export_name string, reason string")
    listed.write.parquet(os.path.join(folder, "listed_duplicates.parquet"))
    return folder


def test_split_exports(spark, small, tmp_path):
    got = {(r.sub_id, r.dataset, r.respondent_id) for r in split.split_exports(spark, small, str(tmp_path)).collect()}
    assert got == {(1, "IT_518863", "IT2_7"), (4, "ZA_AUTO", "ZA_9"), (5, "ES_410532", "INTL_10"), (7, "BRPT_410532", "INTL_11")}
    written = spark.read.parquet(str(tmp_path / "respondents" / "rows" / "country=IT" / "dataset=IT_518863"))
    assert "caste" in written.columns and "origin" not in written.columns
    assert {r.sub_id: r.reason for r in spark.read.parquet(str(tmp_path / "unrouted")).collect()} == {2: "test", 3: "unsubmitted", 6: "listed_duplicate"}


def test_sink_counts_what_is_written(spark, small):
    got = {r.dataset: (r.country, r.n_rows, r.n_columns) for r in split.sink_by_country(spark, small).collect()}
    assert got == {"IT_518863": ("IT", 1, 4), "NL_AUTO": ("NL", 0, 0), "ZA_AUTO": ("ZA", 1, 3)}


@pytest.fixture(scope="module")
def merged(spark, data_dir):
    m = merge.merge(spark, os.path.join(data_dir, "sf0.001"))
    return m, m.merged.toPandas()


def test_merged_columns_hold_no_null(merged):
    _, df = merged
    assert len(df) and not df.drop(columns="respondent_id").isna().any().any()
    assert not df.duplicated(["dataset", "late", "sub_id"]).any()
    items = [c for c in df.columns if c.startswith("FTOS_v1_")]
    assert items == sorted(items, key=lambda c: int(c.rsplit("_", 1)[1]))


def test_merged_answers_follow_the_split(merged):
    """Letter codes are numbers, the gap in one numbering is closed, and countries are real."""
    _, df = merged
    pilot = df[df.dataset == "BR_PILOT"]
    assert len(pilot) and (pilot.FTOS_pilot_1 < 990).mean() > 0.5
    gapped = df[df.dataset == "NL_AUTO"]
    assert len(gapped) and (gapped[["LPS_v2_5", "LPS_v2_10"]] != 990).all(axis=None) and "LPS_v2_11" not in df
    assert not set(df.source_country) & {"GLOBAL", "INTL"}


def test_goals_and_labels(merged):
    m, df = merged
    goals = m.goals.toPandas()
    assert len(goals) and set(goals.dataset) <= set(df.dataset)
    assert m.merged.schema["FTOS_v1_1"].metadata["na_values"] == [990, 991, 999]


def test_wide_rows_are_built_where_their_members_are(spark, capsys):
    rows = [("A", False, 1, "X_1", 3.0), ("A", False, 1, "X_2", 4.0), ("A", True, 1, "X_2", 5.0), ("A", True, 1, "X_2", 2.0)]
    numbers = spark.createDataFrame(rows, "dataset string, late boolean, sub_id long, item string, number double")
    wide = side_by_side(numbers, ["X_1", "X_2"], 3)
    wide.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {tuple(r) for r in wide.collect()} == {("A", False, 1, 3.0, 4.0), ("A", True, 1, None, 5.0)}


def test_other_questionnaire_of_the_same_name(spark):
    rows = spark.createDataFrame([("ZA_AUTO", "CAAS_1"), ("CN_410532", "CAAS_1")], "dataset string, item string")
    assert {tuple(r) for r in own_questions(rows).collect()} == {("ZA_AUTO", "CAAS_S_1"), ("CN_410532", "CAAS_1")}
