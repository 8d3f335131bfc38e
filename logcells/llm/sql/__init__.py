"""Brute-force DuckDB reference implementations of the queries expressible in SQL, used in tests."""

from __future__ import annotations

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
