"""Past states of the cleaned datasets, against a screen of only those who had taken part by then."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelspark.plans.cohorts import clean_by_cohort, deliveries
from panelspark.plans.history import quarter_of, release_history
from panelspark.sources.tables import RAW_TABLES, Tables, read_table


@pytest.fixture(scope="module")
def history(spark, data_dir):
    rows = release_history(spark, os.path.join(data_dir, "sf0.001")).collect()
    return {(r.dataset, r.quarter): r for r in rows}


def survivors(flagged):
    counts = flagged.groupBy("dataset").agg(F.count("*").alias("n"), F.count_if(F.col("failed_rule").isNull()).alias("kept"))
    return {r.dataset: (r.n, r.kept) for r in counts.collect()}


def test_last_quarter_is_the_current_state(spark, data_dir, history):
    last = max(q for _, q in history)
    got = {d: (r.n_members, r.n_survivors) for (d, q), r in history.items() if q == last}
    assert got == survivors(clean_by_cohort(spark, os.path.join(data_dir, "sf0.001")))


def test_earlier_quarter_knows_nobody_recorded_later(spark, data_dir, history, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    quarters = sorted({q for _, q in history})
    chosen = quarters[len(quarters) // 2]
    for name in RAW_TABLES:
        rows = read_table(spark, root, name)
        if name.endswith("respondents"):
            rows = rows.filter(quarter_of("recorded_date") <= F.lit(chosen))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {d: (r.n_members, r.n_survivors) for (d, q), r in history.items() if q == chosen}
    assert got == survivors(clean_by_cohort(spark, str(tmp_path)))


def test_changes_add_up(spark, data_dir, history):
    last = deliveries(Tables(spark, os.path.join(data_dir, "sf0.001")), "respondents").agg(F.max("recorded_date")).first()[0]
    for dataset in {d for d, _ in history}:
        rows = sorted((r for (d, _), r in history.items() if d == dataset), key=lambda r: r.quarter)
        months = [r.quarter.year * 12 + r.quarter.month for r in rows]
        assert months == list(range(months[0], last.year * 12 + (last.month - 1) // 3 * 3 + 2, 3))
        before = 0
        for r in rows:
            assert r.n_survivors == before + r.n_new + r.n_restored - r.n_revoked
            before = r.n_survivors
    assert any(r.n_revoked or r.n_restored for r in history.values())


def test_quarters_are_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = spark.range(1).select(quarter_of(F.timestamp_seconds(F.lit(1711929600))), quarter_of(F.timestamp_seconds(F.lit(1711929599)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (dt.date(2024, 4, 1), dt.date(2024, 1, 1))
