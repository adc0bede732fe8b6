"""Operators on the long answer table (one row per submission and question).

The answer table is the largest input. Every operator here keeps it long and partitions
work by ``sub_id``: one submission holds a bounded number of answers, so no key can be
hot, whereas a dataset may hold a third of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import canonical_item
from panelspark.functions.text import is_blank
from panelspark.sources.tables import stored

ANSWER_COLUMNS = ["sub_id", "export_name", "item", "value", "value_label", "answered_at"]

#: Answers that one task sorts at most, so that its memory does not grow with the table.
ANSWERS_PER_TASK = 1_000_000


def by_submission(answers: DataFrame, n_answers: int) -> DataFrame:
    """The answers of each submission in one partition, with about ``ANSWERS_PER_TASK`` in each. Where the
    session's parallelism makes partitions smaller than that, Spark chooses their number."""
    tasks = math.ceil(n_answers / ANSWERS_PER_TASK)
    if tasks <= answers.sparkSession.sparkContext.defaultParallelism:
        return answers.repartition("sub_id")
    return answers.repartition(tasks, "sub_id")


def current_answers(answers: DataFrame, keys: Sequence[str] = (), n_answers: int | None = None) -> DataFrame:
    """One current answer per (sub_id, item), and per value of further ``keys``.

    Exact repeated rows count once. The latest ``answered_at`` wins, then the larger
    ``value`` (nulls lowest), then the larger ``value_label`` in code-point order (nulls
    lowest). ``n_versions`` is the number of distinct rows the pair had. ``n_answers`` is how many rows
    there are at most; they are counted if it is not given, which is cheap for tables as they are stored.

    Plan: one hash exchange on ``sub_id`` and one sort. Rows of a pair are ranked from the oldest
    to the winner, and equal rows share a rank, so the winner's rank is the number of versions.
    A task holds its rows once, in the sort, and there are more tasks for more rows.
    """
    versions = Window.partitionBy(*keys, "sub_id", "item").orderBy("answered_at", "value", "value_label", "export_name")
    n_answers = answers.count() if n_answers is None else n_answers
    rows = by_submission(answers.select(*keys, *ANSWER_COLUMNS), n_answers).withColumns(
        {"n_versions": F.dense_rank().over(versions).cast("long"), "later": F.lead(F.lit(True)).over(versions)}
    )
    return rows.filter("later is null").select(*keys, *ANSWER_COLUMNS, "n_versions")


def with_canonical_items(answers: DataFrame, exports: DataFrame) -> DataFrame:
    """Add ``canonical_item``. The scale version comes from the exports table, which is
    a fixed configuration table and is broadcast."""
    versions = F.broadcast(exports.select("export_name", "scale_version"))
    return answers.join(versions, "export_name", "left").withColumn(
        "canonical_item", canonical_item("item", "scale_version")
    )


def canonical_names(answers: DataFrame, exports: DataFrame) -> DataFrame:
    """The ``canonical_item`` of each question of each export. Questions are few, so answers get their
    names by a join with this table, and no pattern is matched against every answer."""
    names = with_canonical_items(answers.select("export_name", "item").distinct(), exports)
    return stored(names.select("export_name", "item", "canonical_item"))


def answered(value: str | Column = "value", label: str | Column = "value_label") -> Column:
    """An answer counts as given when the value is not null or the label is non-empty."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() | ~is_blank(label)


def held_items(answers: DataFrame, item_col: str = "item") -> DataFrame:
    """Per export, the questions holding a value in some row (value or label not null).

    This is the manifest that separates "not collected" from "not answered". It is an
    aggregate with map-side combining whose output size is exports x questions.
    """
    return (
        answers.groupBy("export_name", item_col)
        .agg(F.max((F.col("value").isNotNull() | F.col("value_label").isNotNull()).cast("int")).alias("h"))
        .filter("h = 1")
        .drop("h")
    )
