"""Partition a table into regions: key ranges bounded by split points.

Region 0 holds the keys below the first split point, and region n starts at the nth. Keys are
compared by their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcells.functions.search import with_range_index
from logcells.functions.text import text_array

# Split points are sent to every task as a literal, so their number is capped.
MAX_SPLIT_POINTS = 100_000

# Keys that share this many leading bytes, such as those with the same salt, belong in one region.
PREFIX_BYTES = 2

# The smallest byte sequences that can complete a UTF-8 character, in ascending order.
_MIN_UTF8_SUFFIXES = (
    b"",
    b"\x80",
    b"\x80\x80",
    b"\x80\x80\x80",
    b"\x90\x80\x80",
    b"\xa0\x80",
)


def normalize_split_points(points: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct non-empty split points in key order."""
    sorted_points = tuple(sorted(set(points) - {""}, key=str.encode))
    if len(sorted_points) > MAX_SPLIT_POINTS:
        raise ValueError(f"a table can have at most {MAX_SPLIT_POINTS} split points")
    return sorted_points


def get_split_points(regions: DataFrame) -> tuple[str, ...]:
    """Collect the split points from a DataFrame with one ``start_key`` row per region."""
    # The first region has no split point; one more row is enough to detect an exceeded limit.
    starts = regions.select("start_key").take(MAX_SPLIT_POINTS + 2)
    return normalize_split_points(row.start_key for row in starts)


def compute_balanced_split_points(
    versions: DataFrame, region_count: int
) -> tuple[str, ...]:
    """Compute split points that divide the versions into regions of roughly equal byte size.

    A region starts at the smallest string with its first prefix, so a skewed prefix results in
    a larger region and fewer regions. The global sort covers at most about 65,000 prefixes.
    """
    if not 1 <= region_count <= MAX_SPLIT_POINTS:
        raise ValueError(f"region_count must be between 1 and {MAX_SPLIT_POINTS}")
    size = F.col("bytes").cast("decimal(28)")
    bytes_before = F.sum(size).over(Window.orderBy("prefix")) - size
    total_bytes = F.sum(size).over(Window.partitionBy())
    starts = (
        versions.groupBy(key_prefix().alias("prefix"))
        .agg(F.sum(cell_bytes()).alias("bytes"))
        .withColumn(
            "region", F.call_function("div", bytes_before * region_count, total_bytes)
        )
        .filter(F.col("region") > 0)
        .groupBy("region")
        .agg(F.min("prefix").alias("prefix"))
    )
    return normalize_split_points(
        _min_string_with_prefix(row.prefix) for row in starts.collect()
    )


def in_key_range(start: str, stop: str) -> Column:
    """Check whether ``row_key`` is in [``start``, ``stop``); an empty string means unbounded."""
    row_key = F.col("row_key")
    return (row_key >= start) & (row_key < stop) if stop else row_key >= start


def key_prefix() -> Column:
    """Return the leading bytes of ``row_key``, used to colocate rows in a region."""
    return F.substring(F.col("row_key").cast("binary"), 1, PREFIX_BYTES)


def cell_bytes() -> Column:
    """Return a cell's contribution to region size: the bytes of its key, qualifier and value."""
    return (
        F.octet_length("row_key")
        + F.octet_length("qualifier")
        + F.octet_length("cell_value")
    )


def with_region(cells: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Add ``region``, the index of the region that contains each ``row_key``."""
    return with_range_index(cells, "region", F.col("row_key"), split_points)


def with_region_start(cells: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Add ``region_start``, the start key of each row's region; empty for the first region."""
    start = F.get(text_array(["", *split_points]), "region")
    return (
        with_region(cells, split_points)
        .withColumn("region_start", start)
        .drop("region")
    )


def build_region_key_ranges(
    spark: SparkSession, split_points: Sequence[str]
) -> DataFrame:
    """Return ``range_no``, ``start_key`` and ``end_key`` per region; empty means unbounded."""
    starts = F.posexplode(text_array(["", *split_points])).alias(
        "range_no", "start_key"
    )
    ranges = spark.range(1, numPartitions=1).select(starts)
    return ranges.withColumn(
        "end_key", F.get(text_array([*split_points, ""]), "range_no")
    )


def _min_string_with_prefix(prefix: bytes) -> str:
    """Return the smallest string whose UTF-8 bytes start with ``prefix``; empty if none exists."""
    for suffix in _MIN_UTF8_SUFFIXES:
        with suppress(UnicodeDecodeError):
            return (prefix + suffix).decode()
    return ""
