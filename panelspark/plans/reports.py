"""Reports on the merged demographics, for the people who describe, translate and publish them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.functions.text import trim_ws
from panelspark.plans.cohorts import MEMBER, clean_datasets
from panelspark.plans.merged import TEXT_DOMAINS, merge_demographics
from panelspark.sources.tables import Tables, new_run_dir, written


def demographics(t: Tables, job: str) -> DataFrame:
    """Split and clean all exports, and write the survivors' merged demographics."""
    out = new_run_dir(t.spark, job)
    return written(merge_demographics(t, clean_datasets(t, out), out), os.path.join(out, "demographics"))


def known(name: str) -> Column:
    """A column's value, null where it holds a code for a missing one."""
    codes = [str(c) if name in TEXT_DOMAINS else c for c in C.MISSING_CODES]
    return F.when(~F.col(name).isin(*codes), F.col(name))


def known_gender() -> Column:
    """Gender by the first wording of the question, or else by the second."""
    return F.when(F.col("gender_v1") != str(C.BY_DESIGN), known("gender_v1")).otherwise(known("gender_v2"))


def describe_sample(people: DataFrame) -> DataFrame:
    """Number, gender, age and citizenship per dataset, per country and overall."""
    people = people.select(*MEMBER, "source_country", known_gender().alias("gender"), known("age").alias("known_age"), "citizen")
    # A submission in several datasets counts once in each row that covers it.
    levels = [
        people,
        people.withColumn("dataset", F.lit(None).cast("string")).dropDuplicates(["source_country", "late", "sub_id"]),
        people.withColumns({"dataset": F.lit(None).cast("string"), "source_country": F.lit(None).cast("string")}).dropDuplicates(["late", "sub_id"]),
    ]
    gender = F.col("gender")
    return levels[0].unionByName(levels[1]).unionByName(levels[2]).groupBy("source_country", "dataset").agg(
        F.count("*").alias("n"),
        F.count_if(gender == "Female").alias("n_female"),
        F.count_if(gender == "Male").alias("n_male"),
        F.count_if(gender.isNotNull() & ~gender.isin("Female", "Male")).alias("n_gender_other"),
        F.count_if(gender.isNull()).alias("n_gender_unknown"),
        F.count("known_age").alias("n_age"),
        F.avg("known_age").alias("mean_age"),
        F.stddev_samp("known_age").alias("sd_age"),
        F.percentile("known_age", 0.5).alias("median_age"),
        F.count_if(F.col("citizen") == 1).alias("n_citizens"),
        F.count_if(F.col("citizen") == 0).alias("n_foreigners"),
    )


def sample_description(spark: SparkSession, root: str) -> DataFrame:
    """Who took part, as the sample table of a paper says."""
    return describe_sample(demographics(Tables(spark, root), "sample_description"))


def untranslated(people: DataFrame, translations: DataFrame) -> DataFrame:
    """Texts that the dictionary lacks, with how many people gave them, where, and the entry that differs
    only by case or white space around it."""
    texts = F.array(*[F.struct(F.lit(domain).alias("domain"), F.col(f"{name}_original").alias("text")) for name, domain in TEXT_DOMAINS.items()])
    said = people.select(*MEMBER, F.explode(texts).alias("t")).select(*MEMBER, "t.*").filter("text is not null and not text rlike '^[0-9]+$'")
    entries = translations.select("domain", "entry_id", "target_text", F.explode(F.array("source_text", "target_text")).alias("text"))
    said = said.join(entries.select("domain", "text").distinct(), ["domain", "text"], "left_anti")
    # A submission can say a text in two columns or datasets.
    gaps = said.groupBy("domain", "text", "late", "sub_id").agg(F.collect_set("dataset").alias("own"))
    gaps = gaps.groupBy("domain", "text").agg(F.count("*").alias("n_people"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("own")))).alias("datasets"))
    plain = F.lower(F.upper(trim_ws("text")))
    close = entries.groupBy("domain", plain.alias("plain")).agg(F.min_by("target_text", "entry_id").alias("suggestion"))
    return gaps.withColumn("plain", plain).join(close, ["domain", "plain"], "left").select("domain", "text", "n_people", "datasets", "suggestion")


def translation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """What translators should add to the dictionary before the next merge."""
    t = Tables(spark, root)
    return untranslated(demographics(t, "translation_gaps"), t.translations)


def count_alike(people: DataFrame) -> DataFrame:
    """For each row, how many rows of its country fit the same description, where a missing value fits any.

    Rows are counted by description. Two descriptions agree if they are equal in the fields that both
    know, so each is looked up once for every set of known fields that occurs (at most 128), by
    equality. No two rows are compared.
    """
    fields = {"gender": known_gender(), **{c: known(c) for c in ("age", "nationality", "citizen", "education", "education_nl", "education_sk")}}
    people = people.select(*MEMBER, "source_country", F.array(*[c.cast("string") for c in fields.values()]).alias("about"))
    kinds = people.groupBy("source_country", "about").agg(F.count("*").alias("n"))
    kinds = kinds.withColumn("knows", F.transform("about", lambda x: x.isNotNull()))
    sets = F.array(*[F.array(*map(F.lit, r.knows)) for r in kinds.select("knows").distinct().collect()] or [F.array(F.lit(True))])
    paired = kinds.withColumn("other", F.explode(sets))
    paired = paired.withColumn("shared", F.zip_with("about", "other", lambda x, there: F.when(there, F.coalesce(x, F.lit(""))).otherwise("")))
    counts = paired.groupBy("source_country", F.col("other").alias("knows"), F.col("knows").alias("other"), "shared").agg(F.sum("n").alias("alike"))
    found = paired.join(counts, ["source_country", "knows", "other", "shared"]).groupBy("source_country", "about").agg(F.sum("alike").alias("n_alike"))
    key = F.to_json("about", {"ignoreNullFields": "false"})
    found = found.select("source_country", key.alias("key"), "n_alike")
    return people.withColumn("key", key).join(found, ["source_country", "key"]).select(*MEMBER, "n_alike")


def disclosure_risk(spark: SparkSession, root: str) -> DataFrame:
    """How many participants nobody could tell from each one by the published demographics."""
    return count_alike(demographics(Tables(spark, root), "disclosure_risk"))
