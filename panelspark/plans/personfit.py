"""Atypical-response queries: Mahalanobis and Guttman scores per scale, and the votes
that combine them across scales.

The per-respondent profile table (one row per respondent, one array per scale) is
stored in the session's shared folder: every scale's moments, the models and
the scoring read it, so the answers are deduplicated and shuffled once, and a lost
executor does not replay the whole lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.config import Scale
from panelspark.functions.text import answer_number
from panelspark.operators import answers as A
from panelspark.operators.personfit import (
    distance_flag,
    group_models,
    group_steps,
    guttman,
    mahalanobis_complete,
    mahalanobis_partial,
    score_rows,
    standardize,
)
from panelspark.operators.profiles import scale_profiles
from panelspark.operators.screens import complete
from panelspark.sources.tables import Tables, stored

VOTE_SCALES = (C.FTOS, C.LPS, C.MLQ)


def profiles(t: Tables, scales: Sequence[Scale], persist: bool = True) -> DataFrame:
    names = A.canonical_names(t.answers, t.exports)
    cur = A.current_answers(t.answers).join(names, ["export_name", "item"], "left")
    cur = stored(cur.select("sub_id", "export_name", "canonical_item", "value", "value_label"))  # profiles read it three times
    prof = scale_profiles(cur, scales, answer_number("value", "value_label"))
    if persist:
        prof = stored(prof)
    return prof


def complete_rows(prof: DataFrame, scale: Scale) -> DataFrame:
    p = f"p_{scale.name}"
    return prof.filter(complete(p)).select(
        "sub_id", F.col("export_name").alias("dataset"), F.col(f"{p}.xs").alias("xs"), F.col(f"{p}.ns").alias("ns")
    )


def stacked_rows(prof: DataFrame, scales: Sequence[Scale]) -> DataFrame:
    """Complete rows of every scale in one table, keyed by ``grp`` (dataset and scale),
    so that one pass of each statistic fits all scales at once."""
    parts = [complete_rows(prof, s).withColumn("scale", F.lit(s.name)) for s in scales]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.withColumn("grp", F.concat_ws("|", "dataset", "scale"))


def all_scale_fits(
    prof: DataFrame,
    scales: Sequence[Scale],
    p: float = 0.001,
    ratio: float | None = None,
    g_threshold: float = 2.0,
) -> DataFrame:
    """Per complete row of an eligible (dataset, scale): ``md_flag`` and ``g_flag``.

    A scale is eligible in a dataset holding at least 2 of its items with at least 2
    complete rows. All scales are fitted together, grouped by (dataset, scale), so the
    number of stages does not grow with the number of scales.
    """
    return scale_flags(stacked_rows(prof, scales), p, ratio, g_threshold)


def scale_flags(
    rows: DataFrame, p: float = 0.001, ratio: float | None = None, g_threshold: float = 2.0
) -> DataFrame:
    """The flags of :func:`all_scale_fits` for stacked complete rows. The longest row sets the size
    of the models, so no item is left out. Both statistics are scored in one pass over the rows."""
    kmax = rows.agg(F.max(F.size("xs"))).first()[0] or 2
    models = {name: m for name, m in group_models(rows, "grp", kmax).items() if m["n"] >= 2 and m["k"] >= 2}
    scored = score_rows(rows, "grp", kmax, models, group_steps(rows, "grp"))
    scored = standardize(scored.withColumn("d2", F.bround("d2", 3)), "grp", "g", g_threshold)
    return scored.select(
        "sub_id", "grp", "dataset", "scale", "d2", distance_flag(kmax, p, ratio).alias("md_flag"), "g", "z", F.col("flagged").alias("g_flag")
    )


def _respondents(prof: DataFrame) -> DataFrame:
    return prof.select("sub_id", F.col("export_name").alias("dataset"))


def _votes(prof: DataFrame, fits: DataFrame, flag) -> DataFrame:
    per = fits.groupBy("sub_id").agg(
        F.sum(flag.cast("int")).cast("int").alias("flags"), F.count(F.lit(1)).cast("int").alias("applicable")
    )
    return _respondents(prof).join(per, "sub_id", "left").select(
        "sub_id",
        "dataset",
        F.coalesce("flags", F.lit(0)).alias("flags"),
        F.coalesce("applicable", F.lit(0)).alias("applicable"),
    )


def share_vote(flags, applicable, threshold: float):
    """Drop on a share of flagged scales for 0 <= t <= 1, else on a count."""
    if 0 <= threshold <= 1:
        return (applicable > 0) & (flags / applicable > threshold)
    return flags >= int(threshold)


# ---------------------------------------------------------------- registered queries


def mahalanobis_scores(spark: SparkSession, root: str, p: float = 0.001) -> DataFrame:
    prof = profiles(Tables(spark, root), [C.FTOS], persist=False)
    rows = stored(complete_rows(prof, C.FTOS))  # read once to fit and once to score
    return mahalanobis_complete(rows, "dataset", C.FTOS.max_item, p).select(
        "sub_id", "dataset", "d2", F.col("md_flag").alias("flagged")
    )


def mahalanobis_partial_scores(spark: SparkSession, root: str, p: float = 0.001) -> DataFrame:
    prof = profiles(Tables(spark, root), [C.FTOS], persist=False).filter(F.col("p_FTOS.k") > 0)
    rows = stored(prof.select("sub_id", F.col("export_name").alias("dataset"), F.col("p_FTOS.xs").alias("xs")))
    return mahalanobis_partial(rows, "dataset", C.FTOS.max_item, p).select(
        "sub_id", "dataset", "n_items", "d2", F.col("md_flag").alias("flagged")
    )


def guttman_scores(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    prof = profiles(Tables(spark, root), [C.FTOS], persist=False)
    g = guttman(stored(complete_rows(prof, C.FTOS)), "dataset")
    return standardize(g, "dataset", "g", threshold).select("sub_id", "dataset", "g", "z", "flagged")


def filter_mahalanobis(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    prof = profiles(Tables(spark, root), VOTE_SCALES)
    v = _votes(prof, all_scale_fits(prof, VOTE_SCALES), F.col("md_flag"))
    return v.select("sub_id", "flags", "applicable", share_vote(F.col("flags"), F.col("applicable"), threshold).alias("dropped"))


def filter_guttman(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    prof = profiles(Tables(spark, root), VOTE_SCALES)
    v = _votes(prof, all_scale_fits(prof, VOTE_SCALES), F.col("g_flag"))
    return v.select("sub_id", "flags", "applicable", share_vote(F.col("flags"), F.col("applicable"), threshold).alias("dropped"))


def atypical_votes(prof: DataFrame, logic: str = "OR", ratio: float | None = None) -> DataFrame:
    fits = all_scale_fits(prof, VOTE_SCALES, ratio=ratio)
    flag = (F.col("md_flag") | F.col("g_flag")) if logic == "OR" else (F.col("md_flag") & F.col("g_flag"))
    return _votes(prof, fits, flag)


def filter_atypical_count(spark: SparkSession, root: str, min_scales: int = 2, logic: str = "OR") -> DataFrame:
    prof = profiles(Tables(spark, root), VOTE_SCALES)
    v = atypical_votes(prof, logic)
    return v.select(
        "sub_id", "dataset", F.col("flags").alias("n_flags"), (F.col("flags") >= min_scales).alias("dropped")
    )


def filter_atypical_ratio(
    spark: SparkSession, root: str, ratio: float = 0.5, min_flags: int = 2, md_ratio: float = 4.0
) -> DataFrame:
    prof = profiles(Tables(spark, root), VOTE_SCALES)
    v = atypical_votes(prof, "OR", ratio=md_ratio)
    dropped = (F.col("applicable") > 0) & (F.col("flags") / F.col("applicable") > ratio) & (F.col("flags") >= min_flags)
    return v.select(
        "sub_id", "dataset", F.col("flags").alias("n_flags"), F.col("applicable").alias("usable"), dropped.alias("dropped")
    )
