"""The split job: raw exports to per-country respondent datasets.

``split_exports`` routes every submission of both deliveries to its country datasets (see
:mod:`panelspark.plans.cohorts`) and writes them under their country, each without the columns that
nobody filled, with the answers beside them. ``standardize_source`` and ``sink_by_country`` do the same
for exports that hold one country and need no routing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.functions.text import digits_to_long, is_blank, trim_ws
from panelspark.operators import answers as A
from panelspark.operators.lookups import with_export_info
from panelspark.operators.screens import is_test_respondent, unsubmitted
from panelspark.plans.cohorts import SUBMISSION, member_answers, split_submissions
from panelspark.plans.respondents import respondent_id
from panelspark.sources.tables import Tables, new_run_dir, written

EXPORT_INFO = ["id_prefix", "id_offset", "filter_unsubmitted", "country_token"]


# ---------------------------------------------------------------- standardising


def standardized(t: Tables) -> DataFrame:
    """Respondents counted once, with test rows dropped, unsubmitted rows dropped where
    the export says so, and the corpus-wide ``respondent_id``."""
    r = with_export_info(t.respondents_once(), t.exports, EXPORT_INFO)
    keep = ~is_test_respondent() & (~F.coalesce(F.col("filter_unsubmitted"), F.lit(False)) | ~unsubmitted())
    return r.filter(keep).withColumn(
        "respondent_id", respondent_id(F.col("raw_id"), F.col("id_prefix"), F.col("id_offset"))
    )


def column_manifest(df: DataFrame, dataset_col: str = "dataset", skip: Sequence[str] = ()) -> DataFrame:
    """Per dataset, the columns holding a non-null value in some row (``''`` counts):
    one aggregate with a count per column, unpivoted to ``(dataset, column_name,
    n_values)`` rows."""
    cols = [c for c in df.columns if c != dataset_col and c not in skip]
    counts = df.groupBy(dataset_col).agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    return counts.unpivot(dataset_col, cols, "column_name", "n_values").select(
        F.col(dataset_col).alias("dataset"), "column_name", F.col("n_values").cast("long").alias("n_values")
    )


def write_by_country(df: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` under ``out_dir/rows/country=<c>/dataset=<d>`` with each dataset's all-null columns
    dropped; returns the rows and the column manifest, which is written too.

    The input is computed once into ``out_dir/staged``, and the manifest is one aggregate over it.
    Datasets with the same columns are written together, so the number of jobs depends on how many
    different sets of columns there are and not on the number of datasets.
    """
    staged = written(df.hint("rebalance", "dataset"), os.path.join(out_dir, "staged"), "dataset")
    manifest = written(column_manifest(staged, skip=["country"]), os.path.join(out_dir, "manifest"))
    filled = manifest.filter("n_values > 0").groupBy("dataset").agg(F.sort_array(F.collect_list("column_name")).alias("names"))
    for alike in filled.groupBy("names").agg(F.collect_list("dataset").alias("datasets")).collect():
        columns = [c for c in df.columns if c in alike.names or c in ("country", "dataset")]
        rows = staged.filter(F.col("dataset").isin(*alike.datasets)).select(*columns)
        rows.write.mode("append").partitionBy("country", "dataset").parquet(os.path.join(out_dir, "rows"))
    return staged, manifest


def standardize_source(spark: SparkSession, root: str, export: str = "IT_518863") -> DataFrame:
    """Standardise one plain export and write it under its country; returns the ids."""
    r = standardized(Tables(spark, root)).filter(F.col("export_name") == export)
    r = r.withColumn("dataset", F.col("export_name")).withColumn("country", F.col("country_token")).drop(*EXPORT_INFO)
    rows, _ = write_by_country(r, new_run_dir(spark, "standardize_source"))
    return rows.select("sub_id", "dataset", "country", "respondent_id")


def sink_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Write the standardised rows of every export that has a country under it, pruning all-null
    columns; returns for each such export the rows and respondent columns written, also if none are."""
    t = Tables(spark, root)
    own = [c for c in t.respondents.columns if c != "export_name"]
    r = standardized(t).filter("country_token is not null").select(*own, F.col("country_token").alias("country"), F.col("export_name").alias("dataset"))
    rows, manifest = write_by_country(r, new_run_dir(spark, "sink_by_country"))
    rows = rows.groupBy("dataset").agg(F.count("*").alias("n_rows"))
    columns = manifest.filter("n_values > 0 and column_name != 'sub_id'").groupBy("dataset").agg(F.count("*").alias("n_columns"))
    listed = t.exports.filter("country_token is not null").select(F.col("country_token").alias("country"), F.col("export_name").alias("dataset"))
    return listed.join(rows, "dataset", "left").join(columns, "dataset", "left").fillna(0).select("country", "dataset", "n_rows", "n_columns")


# ---------------------------------------------------------------- routing


def ftos_answered(t: Tables, export: str) -> DataFrame:
    """sub_ids of one export with some FTOS question (attention control included)
    answered."""
    return (
        A.current_answers(t.answers.filter(F.col("export_name") == export))
        .filter(F.col("item").startswith("FTOS_") & A.answered())
        .select("sub_id")
        .distinct()
        .withColumn("ftos", F.lit(True))
    )


def evidence_routes(r: DataFrame, ftos: DataFrame) -> DataFrame:
    """Move English and Hindi respondents between the Indian (Hindi) and Indian English
    cohorts by what they answered.

    * English with caste answered: Indian (Hindi) cohort, demographics overwritten.
    * Hindi with caste answered, or no FTOS question answered: Indian (Hindi) cohort.
    * Hindi without caste but with FTOS answers and no SH1 answer: overwritten, then
      into the English pool; with an SH1 answer: in neither cohort.
    * English pool: ids strictly inside the Indian English batch range, except one id,
      whose origin is not a listed non-Indian origin (null passes), go to the Indian
      English cohort, overwritten; the rest of the pool is dropped.

    "Overwritten" sets the nationality to India and clears the origin.
    """
    lang = F.col("startlanguage")
    caste = ~is_blank(trim_ws("caste"))
    ftos_hit = F.coalesce(F.col("ftos"), F.lit(False))
    sh1 = F.col("sh1").isNotNull()
    n = digits_to_long("raw_id")
    lo, hi = C.INDIAN_EN_ID_RANGE
    in_range = F.coalesce((n > lo) & (n < hi) & (n != C.INDIAN_EN_EXCLUDED_ID), F.lit(False))
    foreign_origin = F.coalesce(F.col("origin").isin(*C.NON_INDIAN_ORIGINS), F.lit(False))

    en, hi_ = lang == "en", lang == "hi"
    to_hi = (en & caste) | (hi_ & (caste | ~ftos_hit))
    hi_to_pool = hi_ & ~caste & ftos_hit & ~sh1
    pool = (en & ~caste) | hi_to_pool
    # A Hindi row moved to the pool has its origin cleared first, so it passes the
    # origin test.
    pool_origin_ok = hi_to_pool | ~foreign_origin
    to_en = pool & in_range & pool_origin_ok
    cohort = F.when(to_hi, F.lit("IN_HI")).when(to_en, F.lit("IN_EN"))
    overwritten = (en & caste) | to_en
    return (
        r.join(ftos, "sub_id", "left")
        .withColumn("cohort", cohort)
        .withColumn("overwritten", overwritten)
        .filter(F.col("cohort").isNotNull())
        .withColumn(
            "nationality_code",
            F.when(F.col("overwritten"), F.lit(C.INDIA_NATIONALITY_CODE)).otherwise(F.col("nationality_code")),
        )
        .withColumn("origin", F.when(F.col("overwritten"), F.lit(None).cast("string")).otherwise(F.col("origin")))
        .drop("ftos")
    )


def reassign_by_evidence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = standardized(t).filter(
        (F.col("export_name") == C.GLOBAL_EXPORT) & F.col("startlanguage").isin(*C.EVIDENCE_LANGUAGES)
    )
    routed = evidence_routes(r, ftos_answered(t, C.GLOBAL_EXPORT))
    return routed.select(
        "sub_id", "raw_id", "startlanguage", "cohort", "nationality_code", "origin", "overwritten"
    )


def split_exports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split every export into country datasets and write them by country: respondents under
    ``respondents/rows``, without columns that nobody filled, and their current answers with canonical
    names under ``answers``. Submissions that reach no dataset are under ``unrouted``, with the reason.
    Returns the datasets that each submission reaches, with its respondent id there."""
    t, out = Tables(spark, root), out_dir or new_run_dir(spark, "split_exports")
    members = split_submissions(t, out).filter("dataset is not null").drop("reason")
    members = with_export_info(members, t.exports, ["id_prefix", "id_offset"])
    members = members.withColumn("respondent_id", respondent_id(F.col("raw_id"), F.col("id_prefix"), F.col("id_offset")))
    rows, _ = write_by_country(members.drop("id_prefix", "id_offset"), os.path.join(out, "respondents"))
    answers = member_answers(t, rows).withColumn("country", F.split_part("dataset", F.lit("_"), F.lit(1)))
    answers.hint("rebalance", "dataset").write.partitionBy("country", "dataset").parquet(os.path.join(out, "answers"))
    return rows.select(*SUBMISSION, "export_name", "dataset", "country", "respondent_id")
