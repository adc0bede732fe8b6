"""The merge job: all cleaned country datasets as one harmonised table, with the goals side table.

The job splits and cleans every export first and merges what passed, so recodes, routes and removals
reach the merged table. Each row holds the respondent's id and dataset, demographics in English beside
the original text, and every registered scale item any dataset collected. Missing values are coded
990 (never asked), 991 (lost to a known fault) or 999 (not answered).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.lookups import with_export_info
from panelspark.plans.answers import goals_table
from panelspark.plans.cohorts import MEMBER, clean_datasets
from panelspark.plans.labels import merged_codebook
from panelspark.plans.merged import merge_demographics, merge_items
from panelspark.plans.respondents import respondent_id
from panelspark.sources.tables import Tables, new_run_dir


@dataclass
class Merged:
    merged: DataFrame
    goals: DataFrame
    codebook: DataFrame


def merge(spark: SparkSession, root: str) -> Merged:
    """Split, clean and merge the tables under ``root``."""
    t, out = Tables(spark, root), new_run_dir(spark, "merge")
    cleaned = clean_datasets(t, out)
    ids = with_export_info(cleaned.members, t.exports, ["id_prefix", "id_offset"])
    ids = ids.select(*MEMBER, "strategy", "printed", respondent_id(F.col("raw_id"), F.col("id_prefix"), F.col("id_offset")).alias("respondent_id"))
    merged = merge_demographics(t, cleaned, out).join(ids, MEMBER).join(merge_items(t, cleaned, out), MEMBER)
    kept = cleaned.flagged.filter("failed_rule is null")
    # Goals are listed by submission; one that reached two datasets has its goals in both.
    answers = cleaned.answers.select(F.struct(*MEMBER).alias("sub_id"), F.col("dataset").alias("export_name"), F.col("item").alias("canonical_item"), "value", "value_label")
    goals = goals_table(t, answers, kept.select(F.struct(*MEMBER).alias("sub_id"), F.col("dataset").alias("export_name")))
    goals = goals.select("sub_id.*", *[c for c in goals.columns if c not in ("sub_id", "source_dataset")])
    return Merged(merged=merged, goals=goals, codebook=merged_codebook(t.codebook, t.exports))


def merge_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Merge the screened survivors and write the merged and goals tables; returns the
    merged table as written."""
    m = merge(spark, root)
    out = new_run_dir(spark, "merge_corpus")
    m.merged.write.mode("overwrite").parquet(os.path.join(out, "merged"))
    m.goals.write.mode("overwrite").parquet(os.path.join(out, "goals"))
    return spark.read.parquet(os.path.join(out, "merged"))


def write_multi_format(m: Merged, out: str) -> list[tuple[str, str, str]]:
    """Write both tables as Parquet with labels (field metadata) and as CSV with plain
    codes, plus the merged codebook; returns ``(table, format, path)`` per output."""
    written = []
    for name, df in (("merged", m.merged), ("goals", m.goals)):
        labelled = os.path.join(out, "labelled", name)
        df.write.mode("overwrite").parquet(labelled)
        written.append((name, "parquet", labelled))
        # The CSV copy is made from the Parquet just written, so the merge runs once.
        df = df.sparkSession.read.parquet(labelled)
        plain = os.path.join(out, "plain", name)
        codes = df.select(*[F.col(f"`{c}`").alias(c, metadata={}) for c in df.columns])
        codes.write.mode("overwrite").option("header", True).csv(plain)
        written.append((name, "csv", plain))
    cb = os.path.join(out, "codebook")
    m.codebook.write.mode("overwrite").parquet(cb)
    written.append(("codebook", "parquet", cb))
    return written


def sink_multi_format(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged and goals tables in both forms with the codebook; returns one
    row per output with the rows read back from it."""
    out = new_run_dir(spark, "sink_multi_format")
    written = write_multi_format(merge(spark, root), out)
    parts = []
    for name, fmt, path in written:
        df = spark.read.parquet(path) if fmt == "parquet" else spark.read.option("header", True).csv(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
        ))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
