"""Response-quality screens as boolean column expressions over per-respondent profiles.

A profile row (see :func:`panelspark.operators.profiles.scale_profiles`) carries ``k``,
``n_answered``, ``xs`` (answers in item order), ``x_min`` and ``x_max``. Each screen is
a predicate that is true when the respondent *fails*; the same predicate serves the
stand-alone screen and the ordered rule engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import col


def _f(p: str, name: str) -> Column:
    return F.col(f"{p}.{name}")


def empty_block(p: str) -> Column:
    """Fails when no item of the block holds an answer (or the block is absent)."""
    return F.coalesce(_f(p, "n_answered"), F.lit(0)) == 0


def complete(p: str) -> Column:
    """Every item the export holds is answered (and it holds at least one)."""
    return F.coalesce((_f(p, "n_answered") == _f(p, "k")) & (_f(p, "k") > 0), F.lit(False))


def straight_line(p: str) -> Column:
    """Fails when all k >= 2 items are answered and all answers are equal. A row with
    any gap is kept."""
    return F.coalesce(
        complete(p) & (_f(p, "k") >= 2) & (_f(p, "x_min") == _f(p, "x_max")), F.lit(False)
    )


def zigzag(p: str, require_adjacent: bool = True) -> Column:
    """Fails when a complete row strictly alternates two values a, b, a, b, ...; with
    ``require_adjacent`` the two values must differ by exactly 1."""
    xs = _f(p, "xs")
    a0 = F.try_element_at(xs, F.lit(1))
    a1 = F.try_element_at(xs, F.lit(2))
    alternates = F.forall(
        F.sequence(F.lit(3), F.greatest(F.size(xs), F.lit(3))),
        lambda i: (i > F.size(xs)) | (F.try_element_at(xs, i) == F.try_element_at(xs, i - 2)),
    )
    cond = complete(p) & (_f(p, "k") >= 2) & (a0 != a1) & alternates
    if require_adjacent:
        cond = cond & (F.abs(a0 - a1) == 1)
    return F.coalesce(cond, F.lit(False))


def too_fast(start: str | Column, end: str | Column, threshold_secs: float) -> Column:
    """Fails when ``end - start`` is below the threshold or unknown (null drops)."""
    secs = duration_seconds(start, end)
    return F.coalesce(secs < F.lit(float(threshold_secs)), F.lit(True))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds between two timestamps, as a double; null if either is null."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def is_test_respondent(ref: str | Column = "ref", name: str | Column = "name") -> Column:
    """'test' in any case, exactly (no trimming), in the referral or nickname field."""
    return F.coalesce(F.lower(col(ref)) == "test", F.lit(False)) | F.coalesce(
        F.lower(col(name)) == "test", F.lit(False)
    )


def unsubmitted(lastpage: str | Column = "lastpage") -> Column:
    """Fails when the submission never reached the end (-1) or its page is unknown."""
    return F.coalesce(col(lastpage) == -1, F.lit(True))


def modal_values(rows: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Most frequent non-null value per group, ties to the smallest.

    Two small aggregates: counts per (group, value), then the winner per group as the
    maximum of (count, -value). Both shrink map-side, so a hot group never reaches one
    task as raw rows.
    """
    counts = rows.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.groupBy(*group_cols).agg(
        F.max(F.struct(F.col("cnt"), (-F.col(value_col)).alias("neg"))).alias("best"),
        F.sum("cnt").alias("n_answered"),
    ).select(
        *group_cols,
        (-F.col("best.neg")).alias("mode"),
        F.col("best.cnt").alias("n_mode"),
        "n_answered",
    )
