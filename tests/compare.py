"""Compare a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "respondents",
    "answers",
    "roster",
    "corrections",
    "listed_duplicates",
    "exports",
    "codebook",
    "translations",
    "late_respondents",
    "late_answers",
    "pilot_profiles",
    "screen_rules",
)


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return int(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same(sdf, sql: str, root: str) -> None:
    expected = duck(sql, root)
    got = spark_rows(sdf)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
