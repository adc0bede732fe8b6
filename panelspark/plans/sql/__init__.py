"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each file is named for the query it checks and reads the raw tables as views named
after them.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
