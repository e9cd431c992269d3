"""Reference SQL of the queries, for checking the Spark jobs against DuckDB.

Each ``<query>.sql`` file sits beside the module that implements the query
and reads the stored relations under their table names.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(PACKAGE_DIR.rglob("*.sql"))}
