"""Joins against configuration-sized tables (exports, codebook, translations).

These are plain joins: Spark broadcasts a side by its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.config import GARBLED_LABEL_EXPORTS
from panelspark.functions.text import number_as_text, repair_mojibake


def lookup(df: DataFrame, small: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    return df.join(small, on, how)


def with_export_info(df: DataFrame, exports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add export-level settings (stage, prefix, offset, ...) to rows by export name."""
    return lookup(df, exports.select("export_name", *cols), "export_name", "left")


def readable_labels(codebook: DataFrame) -> DataFrame:
    """The codebook with the labels of garbled exports repaired, where that gives text."""
    garbled = F.col("export_name").isin(*GARBLED_LABEL_EXPORTS)
    return codebook.withColumn("label", F.when(garbled, F.coalesce(repair_mojibake("label"), "label")).otherwise(F.col("label")))


def label_map(codebook: DataFrame, column_name: str) -> DataFrame:
    """Per export, a map from code to label text for one column. Where several labels
    share a code, the first in codebook row order wins."""
    cb = codebook.select(
        "export_name", "column_name", "code", "label", F.col("_metadata.row_index").alias("row_index")
    ).filter(F.col("column_name") == column_name)
    first = cb.groupBy("export_name", "code").agg(F.min_by("label", "row_index").alias("label"))
    return first.groupBy("export_name").agg(
        F.map_from_entries(F.collect_list(F.struct("code", "label"))).alias(f"labels_{column_name}")
    )


def decode(code: Column, labels: Column) -> Column:
    """Code to label text; an unlabelled code prints as its number; null stays null."""
    return F.when(code.isNull(), None).otherwise(
        F.coalesce(F.try_element_at(labels, code), number_as_text(code))
    )
