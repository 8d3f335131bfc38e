"""Convert fixed-schema ad records (17 string fields) to events, and to and from cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions import keys
from logcells.functions.text import not_blank
from logcells.functions.times import epoch_seconds, from_time_text
from logcells.operators.versions import pivot_current_values
from logcells.schema import (
    ACCEPTED,
    AD_QUALIFIERS,
    AD_RECORD_SCHEMA,
    COLUMN_FAMILY,
    require_schema,
)

# Values of ``valid_flag``. Any other value means the traffic's validity is unknown.
VALID, INVALID = "1", "0"

# A click is attributed to a preceding impression with the same user and creative in this window.
CLICK_KEYS = ("uid", "creative")
CLICK_SECONDS = 1_800


def with_event_time(records: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``event_time`` and drop records with an invalid timestamp.

    Redelivered events are exact duplicate rows. They are retained so that each job can deduplicate
    after selecting the few columns it needs.
    """
    parsed = records.withColumn("event_time", from_time_text(F.col("time_text")))
    return parsed.filter(F.isnotnull("event_time"))


def build_timeline(
    records: DataFrame,
    needs_match: Column,
    is_candidate: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Build the input to :func:`logcells.operators.as_of.nearest_match` from two event types."""
    return (
        with_event_time(records)
        .filter(needs_match | is_candidate)
        .select(
            F.col("ad_event_id").alias("event_id"),
            epoch_seconds(F.col("event_time")).alias("second"),
            is_candidate.alias("is_candidate"),
            *columns,
        )
    )


def validate(records: DataFrame) -> DataFrame:
    """Validate records for loading, adding ``event_time`` and the ``verdict`` status."""
    status = (
        F.when(F.isnull("event_time"), "no_time")
        .when(
            ~keys.has_identity([F.col(name) for name in keys.ID_FIELDS]), "no_identity"
        )
        .when(~not_blank(F.col("event_type")), "no_type")
        .otherwise(ACCEPTED)
    )
    return (
        require_schema(records, AD_RECORD_SCHEMA)
        .withColumn("event_time", from_time_text(F.col("time_text")))
        .withColumn("verdict", status)
    )


def latest_cells(records: DataFrame) -> DataFrame:
    """Return one cell per salted row key and non-blank field, from the highest ``ad_event_id``.

    Records with the same row key are merged field by field before being unpivoted into cells, so
    the shuffle moves one row per event instead of 17.
    """
    identity = keys.identity_text(
        [F.col(name) for name in keys.ID_FIELDS], F.col("event_type")
    )
    latest_values = [
        F.max(
            F.when(
                not_blank(F.col(name)),
                F.struct(
                    F.col("ad_event_id").alias("seq"), F.col(name).alias("cell_value")
                ),
            )
        ).alias(qualifier)
        for name, qualifier in AD_QUALIFIERS.items()
    ]
    merged = (
        validate(records)
        .filter(F.col("verdict") == ACCEPTED)
        .withColumn("identity_hash", keys.identity_hash(identity))
        .groupBy(
            keys.salted_key(F.col("identity_hash"), F.col("event_time")).alias(
                "row_key"
            )
        )
        .agg(F.count("*").alias("records"), *latest_values)
    )
    return (
        merged.unpivot(
            ["row_key", "records"], list(AD_QUALIFIERS.values()), "qualifier", "winner"
        )
        .filter(F.isnotnull("winner"))
        .select(
            "row_key",
            F.lit(COLUMN_FAMILY).alias("col_family"),
            "qualifier",
            "winner.*",
            F.when(F.col("qualifier") == "time", F.col("records"))
            .otherwise(0)
            .alias("writes"),
        )
    )


def from_versions(versions: DataFrame) -> DataFrame:
    """Pivot stored event rows (those with a ``time`` cell) into records with their ``row_key``."""
    return pivot_current_values(versions, AD_QUALIFIERS).filter(
        F.isnotnull("time_text")
    )
