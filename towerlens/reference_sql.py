"""DuckDB SQL that states what a query returns, kept beside the query's code.

Each ``<query>.sql`` file lives in the package folder of the module that implements the
query. The SQL reads the raw exports registered as views under their table names and
serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Query name -> path of its reference SQL."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    path = sql_files().get(name)
    if path is None:
        raise KeyError(f"no reference SQL for {name!r}")
    return path.read_text()
