"""Look up rows by key, or by the time and identity hash prefix encoded in salted keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions import keys
from logcells.functions.times import time_literal
from logcells.operators.hot_keys import salted_left_join
from logcells.operators.ordered import scan_in_order, with_slices
from logcells.operators.regions import in_key_range
from logcells.operators.versions import current_cells, prefilter_versions, to_wide_rows
from logcells.schema import CELL_COLUMNS
from logcells.storage import materialize

_RANGES_PER_LEAF = 16


def key_range_scan(versions: DataFrame, start: str = "", stop: str = "") -> DataFrame:
    """Return the current cells with row keys in [``start``, ``stop``); empty means unbounded.

    Both bounds are pushed down to the Parquet reader, which skips sorted files outside the range.
    """
    return current_cells(versions.filter(in_key_range(start, stop))).select(
        *CELL_COLUMNS
    )


def get_rows(lookup_keys: DataFrame, versions: DataFrame) -> DataFrame:
    """Return a wide row per distinct requested ``row_key``; ``cells`` is null if not found."""
    row_keys = materialize(
        lookup_keys.select("row_key").dropna().distinct(), "wanted-keys"
    )
    matched = to_wide_rows(versions, row_keys)
    return row_keys.join(matched, "row_key", "left").fillna({"column_count": 0})


def time_range_scan(versions: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the current cells of the salted rows whose key time is in [``start``, ``end``).

    Each salt's key range for these hours is pushed down to the Parquet reader, along with an
    hour filter where files have a ``key_hour``.
    """
    hours = (_format_key_hour(start), _format_key_hour(end))
    if "key_hour" in versions.columns:
        versions = versions.filter(
            F.isnull("key_hour") | F.col("key_hour").between(*hours)
        )
    event_time = keys.key_time(F.col("row_key"))
    in_hour_range = keys.key_hour(F.col("row_key")).between(*hours)
    in_time_range = (event_time >= time_literal(start)) & (
        event_time < time_literal(end)
    )
    in_key_ranges = F.expr(_build_key_range_predicate(keys.SALTS, *hours))
    return current_cells(
        versions.filter(in_hour_range & in_key_ranges & in_time_range)
    ).select("row_key", "qualifier", event_time.alias("event_time"), "cell_value")


def summarize_identity_scans(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the row count and the first and last key for each request's identity and time range.

    Joining requests to rows would pair every request for a hot identity with all its rows.
    Instead, the bounds of each range are sorted together with the identity's keys, and one scan
    finds the number of preceding keys and the adjacent keys for each bound.
    """
    row_key = F.col("row_key")
    bounds = _explode_range_bounds(requests)
    hashed = versions.filter(F.length(row_key) == keys.SALTED_KEY_LENGTH).select(
        row_key, keys.key_hash(row_key).alias("hash")
    )
    requested_hashes = bounds.select(
        "hash", F.lit(True).alias("is_asked_for")
    ).distinct()
    stored_keys = (
        salted_left_join(
            prefilter_versions(hashed, bounds, "hash").distinct(),
            requested_hashes,
            ["hash"],
            "row_key",
        )
        .filter("is_asked_for")
        .drop("is_asked_for")
        .withColumn("time", keys.key_time(row_key))
        .filter(F.isnotnull("time"))
    )
    timeline = materialize(
        bounds.unionByName(stored_keys, allowMissingColumns=True), "scan-timeline"
    )

    # A bound has a null row key, so it sorts before any key with the same time.
    order_by = ["time", "row_key", "request_id", "is_start"]
    scanned = scan_in_order(
        with_slices(timeline, ["hash"], order_by),
        ["hash"],
        order_by,
        sums={"keys_before": F.isnotnull("row_key").cast("bigint")},
        previous={"key_before": "row_key"},
        following={"key_after": "row_key"},
    )
    is_start = F.col("is_start")
    summaries = (
        scanned.filter(is_start.isNotNull())
        .groupBy("request_id")
        .agg(
            F.sum(F.when(is_start, -1).otherwise(1) * F.col("keys_before")).alias(
                "between"
            ),
            F.max(F.when(is_start, F.col("key_after"))).alias("first_key"),
            F.max(F.when(~is_start, F.col("key_before"))).alias("last_key"),
        )
    )
    has_rows = F.col("between") > 0
    return summaries.select(
        "request_id",
        F.greatest("between", F.lit(0)).alias("row_count"),
        F.when(has_rows, F.col("first_key")).alias("first_key"),
        F.when(has_rows, F.col("last_key")).alias("last_key"),
    )


def _explode_range_bounds(requests: DataFrame) -> DataFrame:
    """Emit two bounds per request. A null ``event_type`` gets an empty hash, matching no key."""

    def build_bound(column: str, default: datetime, is_start: bool) -> Column:
        time = F.coalesce(column, time_literal(default))
        return F.struct(time.alias("time"), F.lit(is_start).alias("is_start"))

    identity = keys.identity_text(
        [F.col(name) for name in keys.ID_FIELDS], F.col("event_type")
    )
    hash_prefix = F.substring(keys.identity_hash(identity), 1, 8)
    bounds = F.array(
        build_bound("from_time", datetime.min, True),
        build_bound("to_time", datetime.max, False),
    )
    return requests.select(
        "request_id",
        F.when(F.isnotnull("event_type"), hash_prefix).otherwise("").alias("hash"),
        F.inline(bounds),
    )


def _build_key_range_predicate(
    salts: Sequence[str], first_hour: str, last_hour: str
) -> str:
    """Build a SQL predicate of per-salt key ranges, as a search tree to limit checks per row."""
    if len(salts) <= _RANGES_PER_LEAF:
        ranges = (
            f"row_key >= '{s}|{first_hour}' AND row_key < '{s}|{last_hour};'"
            for s in salts
        )
        return " OR ".join(ranges)
    mid = len(salts) // 2
    lower, upper = (
        _build_key_range_predicate(part, first_hour, last_hour)
        for part in (salts[:mid], salts[mid:])
    )
    return f"row_key < '{salts[mid]}' AND ({lower}) OR row_key >= '{salts[mid]}' AND ({upper})"


def _format_key_hour(time: datetime) -> str:
    return time.isoformat(" ", "hours")
