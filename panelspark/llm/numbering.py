"""Gapless numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def numbered(rows: DataFrame, group: list[str], order: list[str | Column], name: str, bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the row's number from 0 within its group.

    Rows are first dealt into buckets, by a hash of ``order`` unless ``bucket`` is given. Each
    bucket is numbered by itself and starts where the buckets before it end, so numbers ascend
    with the bucket and within it with ``order``. ``rows`` must give the same rows when it is
    computed again.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)) if bucket is None else bucket)
    keys = [*group, "bucket"]
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count("*").alias("size")).withColumn("from", F.coalesce(F.sum("size").over(before), F.lit(0)))
    at = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("at", at).join(starts.drop("size"), keys).withColumn(name, F.col("from") + F.col("at")).drop("bucket", "at", "from")
