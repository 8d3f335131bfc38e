"""Create DataFrames from in-memory keyed records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logcells.schema import RECORD_SCHEMA


def literal_records(
    spark: SparkSession, records: Iterable[tuple[str, tuple[str, str, object]]]
) -> DataFrame:
    """Create a DataFrame of records from ``(row key, (family, qualifier, value))`` tuples.

    Records are numbered in input order for last-write-wins semantics. Values are stored as
    strings, with booleans in lowercase as in JSON.
    """
    rows = [
        (index, row_key, (family, qualifier, _to_string(value)))
        for index, (row_key, (family, qualifier, value)) in enumerate(records)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _to_string(value: object) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)
