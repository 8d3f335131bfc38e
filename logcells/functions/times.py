"""Convert, parse and format wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_format`` and ``to_timestamp`` convert via the session time zone, which shifts
timestamps that fall in a daylight-saving gap. Casts and interval arithmetic don't, so these
functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {timestamp}")
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    timestamp = F.expr(_EPOCH) + millis * F.expr("INTERVAL '0.001' SECOND")
    return F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), timestamp)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC timestamp to whole seconds since the epoch."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '1' SECOND")
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the epoch."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def change_zone(timestamp: Column, from_zone: str, to_zone: str) -> Column:
    """Convert between time zones, keeping the input if the result is outside the years 1-9999."""
    if from_zone == to_zone:
        return timestamp
    converted = F.convert_timezone(F.lit(from_zone), F.lit(to_zone), timestamp)
    return F.when(F.year(converted).between(1, 9999), converted).otherwise(timestamp)


def to_time_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, as used in the ``time`` cell."""
    return F.overlay(F.substring(timestamp.cast("string"), 1, 19), F.lit("T"), 11)


def from_time_text(text: Column) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-ddTHH:mm:ss``, returning null if it is invalid."""
    well_formed = text.rlike(rf"\A{DATE_PATTERN}T{CLOCK_PATTERN}\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def to_millis_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss:SSS``, as used in row keys."""
    return F.overlay(F.rpad(timestamp.cast("string"), 23, "0"), F.lit(":"), 20)
