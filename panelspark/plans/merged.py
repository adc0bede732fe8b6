"""The merged table of all cleaned country datasets: demographics and a data dictionary.

Both read what the cleaning job wrote. A value is missing by design (990) where the dataset never
collected it, lost to a technical error (991), or not given (999).
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.functions.names import canonical_item
from panelspark.functions.text import digits_to_long, free_text_age, parse_decimal, trim_ws
from panelspark.operators.lookups import decode, readable_labels, with_export_info
from panelspark.plans import answers as answer_plans
from panelspark.plans.cohorts import MEMBER, Cleaned, clean_datasets
from panelspark.plans.respondents import (
    categorical_text,
    citizen_by_country,
    citizen_by_yes_no,
    citizen_patterns,
    latest_corrections,
    plain_text,
    with_labels,
)
from panelspark.sources.tables import Tables, new_run_dir, stored, written

#: Translated text columns of the merged table and the dictionary domain of each.
TEXT_DOMAINS = {"gender_v1": "gender", "gender_v2": "gender", "nationality": "country", "origin": "country", "occupation_sk": "occupation"}


#: Members whose wide rows of scale items one task builds at a time.
MEMBERS_PER_TASK = 10_000


def _demographics(t: Tables, members: DataFrame) -> tuple[DataFrame, dict[str, tuple[Column, str, Column]]]:
    """The members with what the columns need, and for each column its value, the source column
    that decides whether a dataset collected it, and the datasets that have it."""
    r = with_export_info(members, t.exports, ["stage", "country_token", "submission_year", "id_prefix"])
    r = with_labels(r, readable_labels(t.codebook), "gender_code", "nationality_code")
    fixes = latest_corrections(t.corrections, "origin").withColumn("export_name", F.lit(C.INTL_EXPORT))
    r = r.withColumn("prefixed_id", F.concat("id_prefix", trim_ws("raw_id"))).join(fixes, ["export_name", "prefixed_id"], "left")
    dataset, early = F.col("dataset"), F.col("stage").isin(*C.EARLY_STAGES)
    english_hindi = (dataset == "IN_HI_562094") & F.coalesce(F.col("startlanguage") == "en", F.lit(False))
    r = r.withColumn("origin", F.when(~english_hindi, F.coalesce("new_value", "origin")))
    r = r.withColumn("citizen_source", F.when(early, F.col("nationality_code").cast("string")).otherwise(F.col("citizen_answer")))

    gender = categorical_text(F.col("gender_code"), F.col("labels_gender_code"))
    nationality = F.coalesce(decode(F.col("nationality_code"), F.col("labels_nationality_code")), F.lit(str(C.NO_ANSWER)))
    by_country = citizen_by_country(nationality, citizen_patterns(F.col("country_token")))
    dutch, slovak, always = dataset == "NL_AUTO", dataset == "SK_AUTO", F.lit(True)
    boxes = {c: (F.coalesce(c, F.lit(0.0)), c, ~slovak) for c in ("occupation_worker", "occupation_student")}
    return r, {
        "gender_v1": (gender, "gender_code", early),
        "gender_v2": (gender, "gender_code", ~early),
        "nationality": (categorical_text(F.col("nationality_code"), F.col("labels_nationality_code")), "nationality_code", early),
        "origin": (plain_text(F.col("origin")), "origin", dataset != "IN_EN_562094"),
        "occupation_sk": (plain_text(F.col("occupation_other")), "occupation_other", slovak),
        "citizen": (F.when(early, by_country).otherwise(citizen_by_yes_no(F.col("citizen_answer"))), "citizen_source", always),
        "age": (free_text_age("age_text", "submission_year").cast("int"), "age_text", always),
        "education": (F.col("education_code"), "education_code", ~dutch & ~slovak),
        "education_nl": (F.col("education_code"), "education_code", dutch),
        "education_sk": (F.col("education_code"), "education_code", slovak),
        **boxes,
    }


def merge_demographics(t: Tables, cleaned: Cleaned, out: str) -> DataFrame:
    """One row of harmonised demographics for each member who passed the screen."""
    r, columns = _demographics(t, cleaned.members)
    sources = sorted({source for _, source, _ in columns.values()})
    held = r.groupBy("dataset").agg(*[(F.count(c) > 0).alias(f"has_{c}") for c in sources])
    r = r.join(cleaned.flagged.filter("failed_rule is null").select(*MEMBER), MEMBER, "left_semi")
    r = r.join(written(held, os.path.join(out, "held_columns")), "dataset")
    coded = {}
    for name, (value, source, there) in columns.items():
        kind = "string" if name in TEXT_DOMAINS else "int" if name in ("citizen", "age") else "double"
        by_design, missing = (F.lit(code).cast(kind) for code in (C.BY_DESIGN, C.NO_ANSWER))
        coded[name] = F.when(there & F.col(f"has_{source}"), F.coalesce(value, missing)).otherwise(by_design).alias(name)
    r = r.select(*MEMBER, F.split_part("dataset", F.lit("_"), F.lit(1)).alias("source_country"), *coded.values())
    words = t.translations.groupBy("domain", "source_text").agg(F.min_by("target_text", "entry_id").alias("english"))
    words = written(words, os.path.join(out, "dictionary"))
    for name, domain in TEXT_DOMAINS.items():
        found = words.filter(F.col("domain") == domain).select(F.col("source_text").alias(f"{name}_original"), "english")
        r = r.withColumnRenamed(name, f"{name}_original").join(found, f"{name}_original", "left")
        r = r.withColumn(name, F.coalesce("english", f"{name}_original")).drop("english")
    texts = [c for name in TEXT_DOMAINS for c in (name, f"{name}_original")]
    rest = ["citizen", "age", "education", "education_nl", "education_sk", "occupation_worker", "occupation_student"]
    return r.select(*MEMBER, "source_country", *texts, *rest)


def merged_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Split and clean all exports, then merge the survivors' demographics."""
    t, out = Tables(spark, root), new_run_dir(spark, "merged_demographics")
    return merge_demographics(t, clean_datasets(t, out), out)


def merged_item_name() -> Column:
    """An item's name in the merged table: the gap in one dataset's numbering is closed."""
    n = F.regexp_extract("item", r"^LPS_\w+_([0-9]+)$", 1).try_cast("int")
    shifted = F.concat(F.regexp_extract("item", r"^(LPS_\w+_)[0-9]+$", 1), (n - 1).cast("string"))
    return F.when((F.col("dataset") == C.GAPPED_EXPORT) & (n > C.GAP_AT), shifted).otherwise(F.col("item"))


def merged_names(answers: DataFrame) -> DataFrame:
    """The registered scale items among each dataset's answers, with their names in the merged table as
    ``merged``. This table is small, so a join with it replaces matching patterns against every answer."""
    names = answers.select("dataset", "item").distinct().withColumn("merged", merged_item_name())
    return stored(names.filter(F.col("merged").rlike(C.REGISTERED_ITEM_PATTERN)))


def merged_numbers(t: Tables, answers: DataFrame) -> DataFrame:
    """Registered scale answers under their merged names, with ``number``. Letter codes become ranks,
    and the gap in one dataset's numbering is closed."""
    ranks = answer_plans.recode_dense(t.spark, t.root).filter("code is not null").select("item", F.col("label").alias("value_label"), "code")
    ranks = ranks.withColumn("item", canonical_item("item", F.lit("pilot"))).distinct().withColumn("dataset", F.lit(C.LETTER_CODED_EXPORT))
    scored = answers.filter(F.col("dataset") == C.LETTER_CODED_EXPORT).join(ranks, ["dataset", "item", "value_label"], "left")
    scored = scored.select(*MEMBER, "item", F.col("code").cast("double").alias("number"))
    others = answers.filter(F.col("dataset") != C.LETTER_CODED_EXPORT)
    others = others.select(*MEMBER, "item", F.coalesce("value", parse_decimal("value_label")).alias("number"))
    return scored.unionByName(others).withColumn("item", merged_item_name()).filter(F.col("item").rlike(C.REGISTERED_ITEM_PATTERN))


def _faulty() -> Column:
    """Whether a technical fault lost the member's answer to the item known for it."""
    low = F.coalesce(digits_to_long("raw_id") <= C.TECHNICAL_ERROR_MAX_ID, F.lit(False))
    return F.col("dataset").startswith(C.TECHNICAL_ERROR_PREFIX) & low


def own_questions(numbers: DataFrame) -> DataFrame:
    """Rename items of datasets whose questionnaire shares a name with another one."""
    item = F.col("item")
    for dataset, renames in C.SOURCE_ITEM_RENAMES.items():
        for pattern, new in renames:
            item = F.when(F.col("dataset") == dataset, F.regexp_replace(item, pattern, new)).otherwise(item)
    return numbers.withColumn("item", item)


def side_by_side(numbers: DataFrame, items: list[str], tasks: int) -> DataFrame:
    """One wide row for each member, with a column for each of the ``items``.

    The answers of a member are brought together before the pivot, so that each of the ``tasks``
    holds wide rows of its own members only, not of all members who answered one of its items.
    """
    return numbers.repartition(tasks, *MEMBER).groupBy(*MEMBER).pivot("item", items).agg(F.max("number"))


def merge_items(t: Tables, cleaned: Cleaned, out: str) -> DataFrame:
    """The scale answers of each member who passed the screen, one column for each item in the
    order of scales and item numbers, with coded missing values. One pivot, then column expressions."""
    numbers = own_questions(merged_numbers(t, cleaned.answers))
    asked = written(numbers.filter("number is not null").select("dataset", "item").distinct(), os.path.join(out, "merged_items"))
    number = F.regexp_extract("item", "([0-9]+)$", 1).cast("int")
    catalogue = asked.select("item", F.regexp_replace("item", "[0-9]+$", "").alias("scale"), number.alias("n")).distinct()
    items = [r["item"] for r in catalogue.orderBy("scale", "n").collect()]  # as many as the questionnaires have
    held = asked.groupBy("dataset").agg(F.collect_set("item").alias("held"))
    kept = cleaned.members.select(*MEMBER, _faulty().alias("faulty"))
    kept = kept.join(cleaned.flagged.filter("failed_rule is null").select(*MEMBER), MEMBER, "left_semi")
    wide = side_by_side(numbers, items, math.ceil(cleaned.flagged.count() / MEMBERS_PER_TASK) or 1)
    by_design, lost, missing = (F.lit(float(code)) for code in (C.BY_DESIGN, C.TECHNICAL_ERROR, C.NO_ANSWER))
    labels = {"labels": {str(k): v for k, v in C.MISSING_LABELS.items()}, "na_values": list(C.MISSING_CODES)}

    def coded(item: str) -> Column:
        value = F.coalesce(F.col(f"`{item}`"), missing)
        value = F.when(F.col("faulty"), lost).otherwise(value) if item == C.TECHNICAL_ERROR_ITEM else value
        return F.when(F.coalesce(F.array_contains("held", item), F.lit(False)), value).otherwise(by_design).alias(item, metadata=labels)

    return kept.join(wide, MEMBER, "left").join(held, "dataset", "left").select(*MEMBER, *map(coded, items))


def describe_items(t: Tables, cleaned: Cleaned) -> DataFrame:
    """One row per merged scale item: who collected it, its range, and why values are missing.

    Answers are counted per dataset and item in one pass; what is missing follows from the number
    of survivors, so no row is made for a value that is not there.
    """
    people = cleaned.members.select(*MEMBER, _faulty().alias("faulty")).join(cleaned.flagged, MEMBER)
    people = people.select(*MEMBER, "faulty", F.col("failed_rule").isNull().alias("kept"))
    sizes = people.groupBy("dataset").agg(F.count_if("kept").alias("rows"), F.count_if(F.col("kept") & F.col("faulty")).alias("lost"))
    lost_item = F.col("item") == C.TECHNICAL_ERROR_ITEM
    x, counts = F.col("number"), F.col("kept") & ~(F.col("faulty") & lost_item)
    answer = counts & x.isNotNull() & ~x.isin(*C.MISSING_CODES)
    per = merged_numbers(t, cleaned.answers).join(people, MEMBER).groupBy("dataset", "item").agg(
        F.count("number").alias("collected"),
        F.count_if(answer).alias("answered"),
        F.count_if(counts & (x == C.BY_DESIGN)).alias("said_by_design"),
        F.count_if(counts & (x == C.TECHNICAL_ERROR)).alias("said_error"),
        F.min(F.when(answer, x)).alias("min_value"),
        F.max(F.when(answer, x)).alias("max_value"),
    )
    per = per.filter("collected > 0").join(sizes, "dataset").withColumn("lost", F.when(lost_item, F.col("lost")).otherwise(0))
    total = cleaned.flagged.filter("failed_rule is null").count()
    found = per.groupBy("item").agg(
        F.count("*").alias("n_datasets"),
        F.sum("answered").alias("n_answered"),
        (F.lit(total) - F.sum("rows") + F.sum("said_by_design")).alias("n_by_design"),
        F.sum(F.col("lost") + F.col("said_error")).alias("n_technical_error"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    missing = F.lit(total) - F.col("n_answered") - F.col("n_by_design") - F.col("n_technical_error")
    return found.select("item", "n_datasets", "n_answered", "n_by_design", "n_technical_error", missing.alias("n_missing"), "min_value", "max_value")


def merged_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Split and clean all exports, then describe the scale items of the survivors."""
    t = Tables(spark, root)
    return describe_items(t, clean_datasets(t, new_run_dir(spark, "merged_data_dictionary")))
