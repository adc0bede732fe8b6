"""How well the scales of the cleaned datasets measure: reliability, and items that work differently.

Both reports read the complete respondents of each scale: those who passed the screen and gave a valid
number to every item that their dataset collected. A score is the sum of these numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.functions.validity import whole_in_range
from panelspark.plans.cohorts import MEMBER, Cleaned, clean_datasets
from panelspark.plans.merged import merged_names
from panelspark.sources.tables import Tables, new_run_dir, written


def merged_answer_top() -> Column:
    """The highest allowed answer to an item under its merged name."""
    top = F.when(F.col("item").startswith("FTOS") & F.col("dataset").isin(*C.FIVE_POINT_FTOS_EXPORTS), F.lit(5))
    for prefix, highest in C.MERGED_ANSWER_TOP_BY_PREFIX:
        top = top.when(F.col("item").startswith(prefix), F.lit(highest))
    return top.otherwise(F.lit(C.DEFAULT_ANSWER_TOP))


def scale_of(item: str) -> Column:
    """An item's name without its final number and an underscore before it."""
    return F.regexp_replace(item, "_?[0-9]+$", "")


def complete_respondents(cleaned: Cleaned, out: str) -> tuple[DataFrame, DataFrame]:
    """The scales of each dataset with their sorted ``items``, and the complete respondents of each with
    their ``answers`` and ``score``. Answers are grouped once by respondent and scale; scales and allowed
    answers are looked up in a small table of the items that each dataset collected."""
    numbers = cleaned.answers.filter("x is not null").select(*MEMBER, F.col("item").alias("asked"), "x")
    names = merged_names(numbers.select("dataset", F.col("asked").alias("item"))).select("dataset", F.col("item").alias("asked"), F.col("merged").alias("item"))
    names = written(names.select("*", scale_of("item").alias("scale"), merged_answer_top().alias("top")), os.path.join(out, "collected_items"))
    scales = names.groupBy("dataset", "scale").agg(F.sort_array(F.collect_set("item")).alias("items")).filter("size(items) >= 2")
    scales = written(scales, os.path.join(out, "scales"))
    kept = cleaned.flagged.filter("failed_rule is null").select(*MEMBER)
    valid = numbers.join(names, ["dataset", "asked"]).filter(whole_in_range("x", F.col("top"))).join(kept, MEMBER, "left_semi")
    people = valid.groupBy(*MEMBER, "scale").agg(F.collect_list(F.struct("item", "x")).alias("answers"), F.sum("x").alias("score"))
    people = people.join(scales, ["dataset", "scale"]).filter("size(answers) = size(items)")
    return scales, written(people, os.path.join(out, "complete_respondents"))


def reliability(scales: DataFrame, people: DataFrame) -> DataFrame:
    """Complete respondents, mean and spread of their scores, and Cronbach's alpha per dataset and scale."""
    keys = ["dataset", "scale"]
    scores = people.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("sd_score"), F.var_samp("score").alias("spread"))
    items = people.select(*keys, F.explode("answers").alias("a")).groupBy(*keys, "a.item").agg(F.var_samp("a.x").alias("v"))
    found = scales.join(scores, keys, "left").join(items.groupBy(*keys).agg(F.sum("v").alias("v")), keys, "left")
    k, n = F.size("items"), F.coalesce("n", F.lit(0))
    alpha = F.when((n >= 2) & (F.col("spread") > 0), k / (k - 1) * (1 - F.try_divide("v", "spread")))
    return found.select(*keys, k.alias("k"), n.alias("n"), "mean_score", F.when(n >= 2, F.col("sd_score")).alias("sd_score"), alpha.alias("alpha"))


def scale_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Split and clean all exports, then report the reliability of every scale."""
    out = new_run_dir(spark, "scale_reliability")
    return reliability(*complete_respondents(clean_datasets(Tables(spark, root), out), out))


def biased_items(people: DataFrame) -> DataFrame:
    """The mean answer of each dataset to each item, and what respondents of other datasets with the same
    scores answered on average. Only datasets that collected the same items are compared.

    Answers are first added up by dataset, score and item; all that follows reads this small table.
    """
    cell = ["scale", "items", "score", "item"]
    cells = people.select("dataset", *cell[:3], F.explode("answers").alias("a")).select("dataset", *cell[:3], "a.*")
    cells = cells.groupBy("dataset", *cell).agg(F.count("*").alias("n"), F.sum("x").alias("total"))
    everyone = Window.partitionBy(*cell)
    cells = cells.withColumn("others", F.sum("n").over(everyone) - F.col("n")).withColumn("others_total", F.sum("total").over(everyone) - F.col("total"))
    matched = cells.filter("others > 0").groupBy("dataset", "scale", "item").agg(
        F.sum("n").alias("n_matched"),
        (F.sum("total") / F.sum("n")).alias("item_mean"),
        (F.sum(F.col("n") * F.col("others_total") / F.col("others")) / F.sum("n")).alias("expected_mean"),
    )
    return matched.select("dataset", "scale", "item", "n_matched", "item_mean", "expected_mean")


def item_bias(spark: SparkSession, root: str) -> DataFrame:
    """Split and clean all exports, then find items that a dataset answers unlike others."""
    out = new_run_dir(spark, "item_bias")
    return biased_items(complete_respondents(clean_datasets(Tables(spark, root), out), out)[1])
