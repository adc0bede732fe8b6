"""How the cleaned datasets stood at the end of each quarter of collection.

Some screening rules compare people with each other: the usual answer to an attention check and the
usual pattern of a scale move as more people take part. So a verdict can change although the person's
answers do not. ``release_history`` counts such changes, to tell whether an early release still holds.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators import answers as A
from panelspark.plans.cohorts import (
    MEMBER,
    dataset_members,
    deliveries,
    first_failures,
    item_patterns,
    matched_scales,
    member_answers,
    member_facts,
    scale_answers,
    scale_sizes,
)
from panelspark.sources.tables import Tables, new_run_dir, written


def quarter_of(moment: Column | str) -> Column:
    """The first day of a moment's calendar quarter in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
    return F.trunc(day, "quarter").cast("date")


def state_name(dataset: Column | str, quarter: Column | str) -> Column:
    """The name under which a dataset is screened as it stood in a quarter."""
    return F.concat_ws("@", dataset, quarter)


def each_quarter(rows: DataFrame, last: Column) -> DataFrame:
    """Rows repeated for every quarter from their own ``quarter`` to the ``last``, each under the name of
    the dataset's state in that quarter."""
    quarters = F.explode(F.sequence("quarter", last, F.expr("interval 3 months")))
    return rows.withColumn("quarter", quarters).withColumn("dataset", state_name("dataset", "quarter")).drop("quarter")


def rules_for_states(rules: list[Row], states: dict[str, list[str]]) -> list[Row]:
    """The rules with each dataset that they name replaced by the names of its ``states``."""

    def named(datasets: list[str] | None) -> list[str] | None:
        return None if datasets is None else [s for d in datasets for s in states.get(d, [])]

    return [Row(**{**r.asDict(), "only_datasets": named(r.only_datasets), "except_datasets": named(r.except_datasets)}) for r in rules]


def screen_by_quarter(t: Tables, members: DataFrame, last: Column, rules: list[Row], out: str) -> DataFrame:
    """``failed_rule`` of each member in every quarter from the one it was recorded in to the ``last``, as
    if nobody had been recorded later.

    Answers are gathered once into one short record for each member and scale. Only these records are
    repeated by quarter; all quarters are then screened together, as datasets of their own.
    """
    members = members.withColumn("quarter", quarter_of("recorded_date"))
    people = written(member_facts(t, members, "quarter"), os.path.join(out, "people"))
    answers = written(member_answers(t, members, "quarter"), os.path.join(out, "answers"))
    first_asked = answers.filter(A.answered()).groupBy("dataset", "item").agg(F.min("quarter").alias("quarter"))
    items = written(matched_scales(first_asked, item_patterns(rules)), os.path.join(out, "scale_items"))
    records = scale_answers(answers, items.drop("quarter")).drop("size").join(people.select(*MEMBER, "quarter"), MEMBER)

    states: dict[str, list[str]] = {}  # a few dozen datasets times the quarters of the survey
    starts = people.groupBy("dataset").agg(F.min("quarter").alias("quarter")).withColumn("name", F.col("dataset"))
    for r in each_quarter(starts, last).collect():
        states.setdefault(r.name, []).append(r.dataset)
    items = written(each_quarter(items, last), os.path.join(out, "items_by_quarter"))
    records = each_quarter(records, last).join(scale_sizes(items), ["dataset", "scale"])
    records = written(records, os.path.join(out, "records_by_quarter"))
    names = [s for own in states.values() for s in own]
    failed = first_failures(each_quarter(people, last), names, items, records, rules_for_states(rules, states), out)
    quarter = F.substring_index("dataset", "@", -1)
    return failed.withColumn("quarter", quarter.cast("date")).withColumn("dataset", F.expr("left(dataset, length(dataset) - 11)"))


def verdict_changes(failed: DataFrame) -> DataFrame:
    """Per dataset and quarter, its members and survivors, and how the survivors differ from those of the
    quarter before: ``n_new`` were recorded since, ``n_restored`` had failed, ``n_revoked`` now fail."""
    before = F.lag("survives").over(Window.partitionBy(*MEMBER).orderBy("quarter"))
    rows = failed.withColumn("survives", F.col("failed_rule").isNull()).withColumn("before", before)
    now = F.col("survives")
    return rows.groupBy("dataset", "quarter").agg(
        F.count("*").alias("n_members"),
        F.count_if(now).alias("n_survivors"),
        F.count_if(now & F.col("before").isNull()).alias("n_new"),
        F.count_if(now & ~F.col("before")).alias("n_restored"),
        F.count_if(~now & F.col("before")).alias("n_revoked"),
    )


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """The country datasets as cleaning would have left them at the end of every quarter.

    One row per dataset and quarter, from that of its first member to the latest in which any
    submission was recorded. The latest agrees with ``clean_by_cohort``. Members without a recording
    date are in no quarter.
    """
    t, out = Tables(spark, root), new_run_dir(spark, "release_history")
    last = deliveries(t, "respondents").agg(quarter_of(F.max("recorded_date"))).first()[0]
    rules = t.screen_rules.orderBy("rule_order").collect()
    return verdict_changes(screen_by_quarter(t, dataset_members(t, out), F.lit(last).cast("date"), rules, out))
