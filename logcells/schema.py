"""Schemas and constants shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The only column family of a cell table.
COLUMN_FAMILY = "ext"

# Status of an input line or record that passes all validation rules.
ACCEPTED = "accepted"

CELL_KEY = ("row_key", "qualifier")
CELL_COLUMNS = ("row_key", "col_family", "qualifier", "cell_value")
CELL_SCHEMA = "row_key string, col_family string, qualifier string, cell_value string"
VERSION_SCHEMA = f"{CELL_SCHEMA}, written_at timestamp_ntz"

# Optional tiebreaker column that lets even identical cells be distributed across tasks.
# It is not written to the output.
SPREAD_COLUMN = "spread"

LINE_SCHEMA = "line_id bigint, file_path string, raw_line string"

RECORD_SCHEMA = (
    "record_id bigint, row_key string, "
    "cell struct<col_family: string, qualifier: string, cell_value: string>"
)

# Maps the 17 string fields of the fixed-schema ad record to their column qualifiers.
AD_QUALIFIERS = {
    "tid": "tid",
    "tid2": "tid2",
    "uid": "uid",
    "uid2": "uid2",
    "ak": "ak",
    "ad_group": "adGroup",
    "ad_location": "adLocation",
    "ad_plan": "adPlan",
    "advertiser": "advertiser",
    "redirect_app_id": "redirectAppId",
    "ccode": "ccode",
    "creative": "creative",
    "flow_owner": "flowOwner",
    "production": "production",
    "valid_flag": "valid",
    "time_text": "time",
    "event_type": "type",
}
AD_RECORD_SCHEMA = "ad_event_id bigint, " + ", ".join(
    f"{name} string" for name in AD_QUALIFIERS
)


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``. Raise if a field is missing or has the wrong type."""
    expected = StructType.fromDDL(schema)
    actual_types = _leaf_types(df.schema)
    mismatches = [
        f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in _leaf_types(expected).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise ValueError("unexpected schema: " + "; ".join(mismatches))
    return df.select(*expected.names)


def _leaf_types(struct: StructType, prefix: str = "") -> dict[str, str]:
    types = {}
    for field in struct:
        if isinstance(field.dataType, StructType):
            types.update(_leaf_types(field.dataType, f"{prefix}{field.name}."))
        else:
            types[prefix + field.name] = field.dataType.simpleString()
    return types
