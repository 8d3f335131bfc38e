"""Audience reports: SDK version adoption, user sessions and identity resolution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.functions.keys import ID_FIELDS, ID_KINDS
from logcells.functions.text import content_digest, null_if_blank
from logcells.functions.times import MIN_EPOCH_MILLIS, epoch_micros
from logcells.operators import json_logs
from logcells.operators.components import connected_components
from logcells.storage import materialize

SESSION_GAP = timedelta(minutes=30)


def sdk_version_adoption(lines: DataFrame) -> DataFrame:
    """Return the event count, device count and share of daily events per day and SDK version."""
    version = F.coalesce(
        null_if_blank(F.col("v2")), null_if_blank(F.col("v")), F.lit("")
    )
    events = _distinct_events(
        lines,
        F.col("event_time").cast("date").alias("event_day"),
        version.alias("sdk_version"),
        _ext_id("tid").alias("tid"),
    )
    day_total = F.sum("event_count").over(Window.partitionBy("event_day"))
    return (
        events.groupBy("event_day", "sdk_version")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("tid").alias("device_count"),
        )
        .withColumn("day_share", F.col("event_count") / day_total)
    )


def user_sessions(lines: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, starting a new session when inactivity exceeds ``gap``.

    Events are bucketed into time slots of length ``gap``. A slot never spans two sessions, so the
    window functions run over a user's slots (48 a day by default) regardless of event volume.
    """
    gap_micros = gap // timedelta(microseconds=1)
    micros_since_year_one = epoch_micros(F.col("event_time")) - MIN_EPOCH_MILLIS * 1000
    events = _distinct_events(
        lines,
        F.coalesce(*map(_ext_id, ID_FIELDS), F.lit("")).alias("user_key"),
        F.col("event_time"),
        F.col("item_count"),
        F.col("ext")["type"].alias("type"),
    ).withColumn(
        "slot", F.call_function("div", micros_since_year_one, F.lit(gap_micros))
    )
    slot_type_stats = materialize(
        events.groupBy("user_key", "slot", "type").agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
            F.sum("item_count").alias("items"),
        ),
        "session-slots",
    )

    user_window = Window.partitionBy("user_key").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(user_window) <= F.lit(gap)
    slot_sessions = (
        slot_type_stats.groupBy("user_key", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            "user_key", "slot", F.max("start").over(user_window).alias("session_start")
        )
    )
    return (
        slot_type_stats.join(slot_sessions, ["user_key", "slot"], "left")
        .groupBy("user_key", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("items").alias("item_count"),
            F.count_distinct("type").alias("type_count"),
        )
    )


def identity_components(lines: DataFrame) -> DataFrame:
    """Find the connected components of account and device ids linked by log lines."""
    nodes = [
        F.concat(F.lit(prefix), _ext_id(name)) for name, prefix in ID_KINDS.items()
    ]
    # Linking each id in a line to the smallest one gives the same components as linking all pairs.
    edges = (
        json_logs.parse_events(lines)
        .select(F.array(*nodes).alias("nodes"))
        .select(F.array_min("nodes").alias("a"), F.explode_outer("nodes").alias("b"))
    )
    return connected_components(edges.filter(F.isnotnull("b")))


def _ext_id(name: str) -> Column:
    return null_if_blank(F.col("ext")[name])


def _distinct_events(lines: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and deduplicate by line digest, to avoid shuffling the raw text."""
    events = json_logs.parse_events(lines)
    return events.select(
        content_digest(F.col("raw_line")).alias("digest"), *columns
    ).distinct()
