"""Canonical question names.

Exports name the same question differently (``FTOS_FTOS3``, ``MiLQ_5``, ``CAAS_SQ001``).
:func:`canonical_item` maps a raw name to the name the screens and the merge use, as one
column expression evaluated on every answer row; no lookup table is joined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.text import ColumnOrName, col


def _num(c: Column) -> Column:
    """Digits without leading zeros."""
    return c.cast("int").cast("string")


def canonical_item(item: ColumnOrName, scale_version: ColumnOrName) -> Column:
    """Apply the ordered rename rules; the first matching rule wins.

    * ``FTOS_FTOSn`` / ``FTOS_n`` -> ``FTOS_<v>_n``; ``LPS_LPSn`` / ``LPS_n`` -> ``LPS_<v>_n``
      where ``v`` is the export's scale version (pilot, v1, v2)
    * ``MiLQ_n`` -> ``MLQ_n``; ``CAAS_SQ00d`` -> ``CAAS_d`` (two zeros required, so
      ``CAAS_SQ010`` and above are unchanged); ``LS_BRSn`` -> ``BRS_n``;
      ``DASS21_DASSn`` -> ``DASS_n``; ``ESS_ESn`` -> ``ES_n``
    * ``FTOS_X``, ``LPS_X``, ``CAAS_X`` -> lower-case ``x``
    * ``LPSgoals_goaln_`` and ``LPSgoalsn_`` prefixes -> ``LPSgoaln_``
    * ``LoTeDGI_SQnnn`` -> ``Psy_DGI((n+1)/2)`` for odd n, ``Psy_LOT(n/2)`` for even n

    Each pattern is only tried on names that start like it, since most names fit none.
    """
    i = col(item)
    v = col(scale_version)

    def rx(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract(i, pattern, group)

    def fits(prefix: str, pattern: str) -> Column:
        return i.startswith(prefix) & i.rlike(pattern)

    ftos = r"^FTOS_(?:FTOS)?([0-9]+)$"
    lps = r"^LPS_(?:LPS)?([0-9]+)$"
    simple = [
        ("MiLQ_", r"^MiLQ_([0-9]+)$", "MLQ_"),
        ("CAAS_SQ00", r"^CAAS_SQ00([0-9])$", "CAAS_"),
        ("LS_BRS", r"^LS_BRS([0-9]+)$", "BRS_"),
        ("DASS21_DASS", r"^DASS21_DASS([0-9]+)$", "DASS_"),
        ("ESS_ES", r"^ESS_ES([0-9]+)$", "ES_"),
    ]
    goal = r"^LPSgoals(?:_goal)?([0-9]+)_(.*)$"
    dgi = r"^LoTeDGI_SQ([0-9]{3})$"
    dgi_n = rx(dgi).cast("int")

    expr = F.when(fits("FTOS_", ftos), F.concat(F.lit("FTOS_"), v, F.lit("_"), _num(rx(ftos))))
    expr = expr.when(fits("LPS_", lps), F.concat(F.lit("LPS_"), v, F.lit("_"), _num(rx(lps))))
    for old, pattern, new in simple:
        expr = expr.when(fits(old, pattern), F.concat(F.lit(new), _num(rx(pattern))))
    expr = expr.when(i.isin("FTOS_X", "LPS_X", "CAAS_X"), F.regexp_replace(i, "X$", "x"))
    expr = expr.when(
        fits("LPSgoals", goal), F.concat(F.lit("LPSgoal"), _num(rx(goal, 1)), F.lit("_"), rx(goal, 2))
    )
    expr = expr.when(
        fits("LoTeDGI_SQ", dgi),
        F.when(
            dgi_n % 2 == 1, F.concat(F.lit("Psy_DGI"), ((dgi_n + 1) / 2).cast("int").cast("string"))
        ).otherwise(F.concat(F.lit("Psy_LOT"), (dgi_n / 2).cast("int").cast("string"))),
    )
    return expr.otherwise(i)


def item_number(item: ColumnOrName, pattern: str) -> Column:
    """The item number captured by the first group of ``pattern``, or null."""
    return F.regexp_extract(col(item), pattern, 1).try_cast("int")  # of other names it extracts "", which is no number


def interleaved_item(item: ColumnOrName) -> Column:
    """Split the interleaved pilot block ``LoTeDGI_SQnnn`` into its two scales."""
    pattern = r"^LoTeDGI_SQ([0-9]{3})$"
    n = item_number(item, pattern)
    return F.when(
        col(item).rlike(pattern),
        F.when(n % 2 == 1, F.concat(F.lit("Psy_DGI"), ((n + 1) / 2).cast("int").cast("string")))
        .otherwise(F.concat(F.lit("Psy_LOT"), (n / 2).cast("int").cast("string"))),
    )
