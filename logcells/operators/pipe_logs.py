"""Parse pipe-delimited log lines: ``row key|qualifier|value``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcells.schema import ACCEPTED, COLUMN_FAMILY

# Trailing empty fields are ignored, so a line has three fields if the third or any later field
# is non-empty.
_THREE_FIELDS = r"\A[^|]*+\|[^|]*+\|++[^|]"


def parse(lines: DataFrame) -> DataFrame:
    """Add the validation status as ``verdict`` and, for accepted lines, the cell columns.

    Nothing is trimmed or unquoted, and fields after the third are ignored.
    """
    line = F.col("raw_line")
    validation_status = (
        F.when(~line.rlike(_THREE_FIELDS).eqNullSafe(True), "too_few_fields")
        .when(line.startswith("|"), "empty_key")
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("verdict") == ACCEPTED
    fields = F.col("fields")
    return (
        lines.withColumn("verdict", validation_status)
        .withColumn("fields", F.when(is_accepted, F.split(line, r"\|", 4)))
        .withColumns(
            {
                "row_key": fields[0],
                "col_family": F.when(is_accepted, COLUMN_FAMILY),
                "qualifier": fields[1],
                "cell_value": fields[2],
            }
        )
        .drop("fields")
    )


def cells(lines: DataFrame) -> DataFrame:
    """Return the accepted lines with their parsed cell columns."""
    return parse(lines).filter(F.col("verdict") == ACCEPTED)
