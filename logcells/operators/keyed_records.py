"""Validate caller-supplied keyed records, each with a row key and one nested cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcells.functions.text import not_empty
from logcells.schema import ACCEPTED, COLUMN_FAMILY, RECORD_SCHEMA, require_schema


def validate(records: DataFrame) -> DataFrame:
    """Add the ``verdict`` status column. Qualifiers and values may be empty but not null."""
    status = (
        F.when(~not_empty(F.col("row_key")), "empty_key")
        .when(~F.col("cell.col_family").eqNullSafe(COLUMN_FAMILY), "bad_family")
        .when(F.isnull("cell.qualifier") | F.isnull("cell.cell_value"), "null_field")
        .otherwise(ACCEPTED)
    )
    return require_schema(records, RECORD_SCHEMA).withColumn("verdict", status)


def cells(records: DataFrame) -> DataFrame:
    """Flatten valid records into cells, preserving ``record_id``."""
    valid_records = validate(records).filter(F.col("verdict") == ACCEPTED)
    return valid_records.select(
        "record_id", "row_key", "cell.col_family", "cell.qualifier", "cell.cell_value"
    )
