"""Table health checks: region sizes, row key integrity and consistency between replicas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.functions import keys
from logcells.operators import regions
from logcells.operators.versions import current_cells, pivot_current_values


def key_range_stats(versions: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Return row and version counts and the first and last key per region, including empty ones."""
    stats = (
        regions.with_region(versions.groupBy("row_key").count(), split_points)
        .groupBy(F.col("region").alias("range_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("count").alias("version_count"),
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
        )
    )
    key_ranges = regions.build_region_key_ranges(versions.sparkSession, split_points)
    return key_ranges.join(stats, "range_no", "left").fillna(0)


def region_stats(versions: DataFrame, region_df: DataFrame) -> DataFrame:
    """Return :func:`key_range_stats` for the given regions, by ``start_key`` and ``host_name``."""
    stats = key_range_stats(versions, regions.get_split_points(region_df))
    hosts = region_df.select("start_key", "host_name")
    return hosts.join(stats.drop("range_no", "end_key"), "start_key")


def plan_region_splits(versions: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Compute each region's size and the key prefix that would split it most evenly.

    Only whole two-byte prefixes are candidates, so a salt bucket is never split. This also limits
    the sort to about 65,000 prefix sizes per table.
    """
    window = Window.partitionBy("range_no")
    bytes_below = F.sum("bytes").over(
        window.orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
    )
    imbalance = F.abs(F.col("total") - 2 * F.col("below"))
    best_split = F.min(
        F.when(F.isnotnull("below"), F.struct(imbalance, "prefix", "below"))
    )
    split_stats = (
        regions.with_region(versions, split_points)
        .groupBy(
            F.col("region").alias("range_no"), regions.key_prefix().alias("prefix")
        )
        .agg(F.sum(regions.cell_bytes()).alias("bytes"))
        .withColumns({"below": bytes_below, "total": F.sum("bytes").over(window)})
        .groupBy("range_no")
        .agg(
            F.sum("bytes").alias("total_bytes"),
            F.count("*").alias("prefix_count"),
            F.lower(F.hex(best_split.prefix)).alias("split_prefix_hex"),
            best_split.below.alias("bytes_below"),
        )
    )
    return (
        regions.build_region_key_ranges(versions.sparkSession, split_points)
        .join(split_stats, "range_no", "left")
        .drop("range_no", "end_key")
        .fillna({"total_bytes": 0, "prefix_count": 0})
    )


def audit_row_keys(versions: DataFrame) -> DataFrame:
    """Check that each row key is still consistent with the row's id, type and time cells."""
    row_key = F.col("row_key")
    ids = [F.col(name) for name in keys.ID_FIELDS]
    is_complete = (
        F.isnotnull("type") & F.isnotnull("time") & F.coalesce(*ids).isNotNull()
    )
    hash_prefix = F.substring(
        keys.identity_hash(keys.identity_text(ids, F.col("type"))), 1, 8
    )
    status = (
        F.when(F.isnull("key_time"), "unsalted")
        .when(~is_complete, "incomplete")
        .when(keys.key_hash(row_key) != F.col("expected_hash"), "hash_mismatch")
        .when(F.col("time") != keys.key_time_text(row_key), "time_mismatch")
        .otherwise("ok")
    )
    return (
        pivot_current_values(
            versions, {name: name for name in (*keys.ID_FIELDS, "type", "time")}
        )
        .withColumn("key_time", keys.key_time(row_key))
        .withColumn(
            "expected_hash", F.when(F.isnotnull("key_time") & is_complete, hash_prefix)
        )
        .select("row_key", status.alias("verdict"), "expected_hash")
    )


def prefix_checksums(versions: DataFrame) -> DataFrame:
    """Compute a checksum of the current cells per two-character key prefix, to compare replicas.

    The checksum is the XOR of every :func:`cell_fingerprint`, so it is order-independent.
    """
    return (
        current_cells(versions)
        .groupBy(checksum_prefix().alias("key_prefix"))
        .agg(
            F.count_distinct("row_key").alias("row_count"),
            F.count("*").alias("cell_count"),
            F.bit_xor(cell_fingerprint()).alias("checksum"),
        )
    )


def checksum_prefix() -> Column:
    """Return the row key prefix that :func:`prefix_checksums` groups cells by."""
    return F.substring("row_key", 1, 2)


def cell_fingerprint() -> Column:
    """Return the first 60 bits of the MD5 hash of a cell's key and value."""
    digest = F.md5(F.concat_ws("\0", "row_key", "qualifier", "cell_value"))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
