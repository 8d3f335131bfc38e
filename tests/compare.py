"""Compare results as multisets of rows, and run the library's DuckDB SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, Row

from logcells.sources.datasets import SCHEMAS, dataset_path


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the datasets in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert result.columns == expected_columns
    assert_rows(result, expected_rows)


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def _to_hashable(value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return f"{value:.12g}"
    return value
