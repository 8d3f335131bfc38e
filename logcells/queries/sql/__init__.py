"""Reference implementations of the queries in plain DuckDB SQL, for tests to compare against.

The SQL favours clear correctness over performance. A file's ``-- uses:`` line lists the other
files that it reads as tables. DuckDB reformats JSON numbers and rejects trailing text after an
object, so the SQL is only valid for lines that have neither.
"""

from __future__ import annotations

import re
from pathlib import Path


def list_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the SQL files in this package and ``extra_folders``, keyed by file stem."""
    folders = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.glob("*.sql")}


def build_statement(name: str, *extra_folders: Path) -> str:
    """Build a single statement from the SQL file ``name``, with its dependencies as CTEs."""
    paths = list_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
