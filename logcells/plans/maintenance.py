"""Jobs that rewrite, copy or export a cell table.

Rewrites commit atomically, so an interrupted rewrite leaves the table unchanged. Each job runs
eagerly and returns a lazily evaluated report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells import storage
from logcells.functions import keys, times
from logcells.operators import ad_records
from logcells.operators.regions import compute_balanced_split_points
from logcells.operators.versions import current_cells, current_value_where
from logcells.reports.table_health import key_range_stats
from logcells.schema import CELL_KEY, VERSION_SCHEMA
from logcells.sinks.bulk import bulk_load
from logcells.sinks.cell_table import CELLS, CellTable, Load
from logcells.sinks.commit_log import Commit, write_parquet


def sort_into_regions(table: CellTable) -> Commit:
    """Rewrite all versions, including adopted ones, into sorted files for the current regions."""
    return table.rewrite("sort", lambda versions: versions)


def resplit(table: CellTable, region_count: int) -> DataFrame:
    """Repartition the table into regions of roughly equal size and return per-region statistics."""
    table.set_split_points(
        compute_balanced_split_points(table.versions(), region_count)
    )
    commit = sort_into_regions(table)
    return key_range_stats(table.versions(commit.number), table.split_points)


def compact(table: CellTable) -> DataFrame:
    """Keep only the current version of each cell; return the cells with ``dropped_versions``."""

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return current_cells(
            versions, writes=F.sum("writes"), dropped_versions=F.count("*") - 1
        )

    commit = table.rewrite("compact", get_latest_versions, resolved=True)
    return table.log.read(CELLS, f"{VERSION_SCHEMA}, dropped_versions bigint", [commit])


def restore(table: CellTable, restore_point: datetime) -> DataFrame:
    """Discard versions written after ``restore_point`` (UTC); return cells whose value changed."""
    is_retained = F.col("written_at") <= times.time_literal(restore_point)
    commit = table.keep_only("restore", lambda versions: versions.filter(is_retained))
    prior_versions = table.versions(as_of=commit.replaces)
    restored_value = F.col("restored_value")
    return (
        current_cells(
            prior_versions,
            restored_value=current_value_where(prior_versions, is_retained),
        )
        .filter(~restored_value.eqNullSafe(F.col("cell_value")))
        .select(
            *CELL_KEY,
            F.when(restored_value.isNull(), "delete")
            .otherwise("revert")
            .alias("change_kind"),
            F.col("cell_value").alias("current_value"),
            restored_value,
        )
    )


def purge_expired_rows(table: CellTable, cutoff: datetime) -> DataFrame:
    """Delete event rows whose key timestamp is before ``cutoff``; other rows never expire.

    Returns counts of removed and retained rows and versions per salt bucket, with all unsalted
    keys in a single bucket.
    """
    key_time = keys.key_time(F.col("row_key"))
    is_expired = (key_time < times.time_literal(cutoff)).eqNullSafe(True)
    commit = table.keep_only("purge", lambda versions: versions.filter(~is_expired))

    removed = (
        table.versions(commit.replaces)
        .filter(is_expired)
        .withColumn("kept", F.lit(False))
    )
    retained = table.versions(commit.number).withColumn("kept", F.lit(True))
    version_counts = removed.unionByName(retained).groupBy("row_key", "kept").count()
    bucket = F.when(key_time.isNull(), "unsalted").otherwise(
        keys.salt(F.col("row_key"))
    )
    is_retained = F.col("kept")
    return version_counts.groupBy(bucket.alias("bucket")).agg(
        F.count_if(~is_retained).alias("removed_rows"),
        F.count_if(is_retained).alias("kept_rows"),
        F.sum(F.when(is_retained, 0).otherwise(F.col("count"))).alias(
            "removed_versions"
        ),
        F.sum(F.when(is_retained, F.col("count")).otherwise(0)).alias("kept_versions"),
    )


def migrate_zone(
    source: CellTable, target: CellTable, from_zone: str, to_zone: str
) -> DataFrame:
    """Bulk load current cells into ``target``, converting key times and time cells to ``to_zone``.

    Unsalted rows are copied unchanged. If two keys collide, e.g. when daylight saving time ends,
    both values are kept as versions. Returns the loaded cells with their ``old_row_key``.
    """
    if source.path == target.path:
        raise ValueError(
            "migrate into a new table; the old keys would stay beside the new ones"
        )

    def convert_zone(timestamp: Column) -> Column:
        return times.change_zone(timestamp, from_zone, to_zone)

    row_key = F.col("row_key")
    value = F.col("cell_value")
    is_salted = F.isnotnull("key_time")
    cells = source.cells().withColumn("key_time", keys.key_time(row_key))
    cells = cells.withColumn(
        "cell_time",
        F.when(is_salted & (F.col("qualifier") == "time"), times.from_time_text(value)),
    )
    new_key = keys.salted_key(keys.key_hash(row_key), convert_zone(F.col("key_time")))
    migrated = cells.select(
        row_key.alias("origin"),
        F.when(is_salted, new_key).otherwise(row_key).alias("row_key"),
        "qualifier",
        F.coalesce(times.to_time_text(convert_zone(F.col("cell_time"))), value).alias(
            "cell_value"
        ),
    )
    commit = bulk_load(target, Load(migrated))
    loaded = target.versions_in([commit])
    return loaded.select(
        F.col("origin").alias("old_row_key"), "qualifier", "row_key", "cell_value"
    )


def export_ad_records(versions: DataFrame, path: str) -> DataFrame:
    """Write event rows as fixed-schema ad records to a new Parquet folder, and read them back."""
    records = ad_records.from_versions(versions)
    write_parquet(records, path)
    return storage.read_parquet(versions.sparkSession, [path], records.schema)
