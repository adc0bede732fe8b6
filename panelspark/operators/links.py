"""Connected classes of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources.tables import reliable_checkpoint


def linked_classes(links: DataFrame) -> DataFrame:
    """The least id that each linked id reaches: ``id`` and ``class_id`` from links ``a``, ``b``, whose
    type can be a struct.

    Every round an id takes the least label among its neighbours and then the label of that label,
    so chains shorten by more than half. Rounds end when no label changes.
    """
    both = reliable_checkpoint(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = reliable_checkpoint(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("class_id")))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class_id").alias("near"))
        now = labels.join(near, F.col("id") == F.col("a")).select("id", "class_id", F.least("class_id", "near").alias("next"))
        far = labels.select(F.col("id").alias("next"), F.col("class_id").alias("far"))
        now = reliable_checkpoint(now.join(far, "next").select("id", F.col("class_id").alias("old"), F.least("next", "far").alias("class_id")))
        labels = now.select("id", "class_id")
        if now.filter("class_id < old").isEmpty():
            return labels
