"""Queries that read, audit and maintain the stored cells."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logcells.functions.times import UTC
from logcells.operators import scans, versions
from logcells.plans import backups, copy_repair, erasure, id_index, maintenance
from logcells.queries.trial_tables import (
    empty_table,
    read_store_split_points,
    create_stored_table,
)
from logcells.reports import estimates, table_health
from logcells.sources.datasets import read_dataset
from logcells.storage import scratch_folder, scratch_scope

SCAN_START = datetime(2025, 3, 3, 6)
SCAN_END = datetime(2025, 3, 4, 18)
RETENTION_CUTOFF = datetime(2025, 3, 4)
RESTORE_POINT = datetime(2025, 3, 5)
NEW_ZONE = "+08:00"
NEW_REGION_COUNT = 64


def table_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per key, with a map of all its current columns."""
    return versions.to_wide_rows(_read_stored_cells(spark, data_dir))


def table_row_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current stored row for each row key in the pending keyed records."""
    return scans.get_rows(
        read_dataset(spark, data_dir, "cell_records"),
        _read_stored_cells(spark, data_dir),
    )


def table_time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Return the current cells of all events in ``[start, end)``, across all salts."""
    return scans.time_range_scan(_read_stored_cells(spark, data_dir), start, end)


def table_identity_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events matching each scan request's identity and time range."""
    requests = read_dataset(spark, data_dir, "scan_requests")
    return scans.summarize_identity_scans(requests, _read_stored_cells(spark, data_dir))


def cell_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each cell's values."""
    return versions.value_history(_read_stored_cells(spark, data_dir))


def table_ad_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored event rows as fixed-schema ad records."""
    path = f"{scratch_folder(spark, 'export')}/ad_records"
    return maintenance.export_ad_records(_read_stored_cells(spark, data_dir), path)


def region_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's size and the key prefix that splits it most evenly in two."""
    return table_health.plan_region_splits(
        _read_stored_cells(spark, data_dir), read_store_split_points(spark, data_dir)
    )


def row_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row's key is consistent with its id, type and time cells."""
    return table_health.audit_row_keys(_read_stored_cells(spark, data_dir))


def table_copy_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum of the current cells per key prefix."""
    return table_health.prefix_checksums(_read_stored_cells(spark, data_dir))


def approx_qualifier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count, distinct value count and value sizes of each qualifier."""
    return estimates.qualifier_profile(_read_stored_cells(spark, data_dir))


def presplit_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored cells into a new table pre-split at the 256 salts; report each key range."""
    table = create_stored_table(spark, data_dir)
    maintenance.sort_into_regions(table)
    range_stats = table_health.key_range_stats(table.versions(), table.split_points)
    return range_stats.drop("first_key", "last_key")


def table_resplit(
    spark: SparkSession, data_dir: str, region_count: int = NEW_REGION_COUNT
) -> DataFrame:
    """Rewrite the table into regions of about equal size; report each key range."""
    table = create_stored_table(
        spark, data_dir, read_store_split_points(spark, data_dir)
    )
    return maintenance.resplit(table, region_count)


def table_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary index from each id to its stored events and return the index cells."""
    index = empty_table(spark)
    id_index.build_index(_read_stored_cells(spark, data_dir), index)
    return index.cells()


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table and return each cell with the number of versions removed."""
    return maintenance.compact(create_stored_table(spark, data_dir))


def table_restore(
    spark: SparkSession, data_dir: str, point: datetime = RESTORE_POINT
) -> DataFrame:
    """Restore the table to ``point`` and return the changed cells."""
    return maintenance.restore(create_stored_table(spark, data_dir), point)


def table_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Purge the events before ``cutoff`` and return the purged and retained counts."""
    return maintenance.purge_expired_rows(create_stored_table(spark, data_dir), cutoff)


def row_key_zone_migration(
    spark: SparkSession, data_dir: str, from_zone: str = UTC, to_zone: str = NEW_ZONE
) -> DataFrame:
    """Migrate row keys and time cells to another time zone and return the new table's cells."""
    source = create_stored_table(spark, data_dir)
    target = empty_table(spark)
    return maintenance.migrate_zone(source, target, from_zone, to_zone)


def table_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested accounts; report deleted (per account and total) and retained counts."""
    requests = read_dataset(spark, data_dir, "erasure_requests")
    return erasure.erase_accounts(requests, create_stored_table(spark, data_dir)).report


def table_copy_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the replica to match the stored cells and return the cells that differed."""
    replica = create_stored_table(spark, data_dir, dataset="replica_cells")
    return copy_repair.repair_replica(
        create_stored_table(spark, data_dir), replica
    ).cells


def table_incremental_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create daily backups, verify the latest by restoring it, and report on each backup."""
    table = create_stored_table(spark, data_dir)
    folder = scratch_folder(spark, "backups")
    if backup_commits := backups.create_daily_backups(table, folder, through=date.max):
        day = date.fromisoformat(backup_commits[-1].details["day"])
        with scratch_scope():
            restored = backups.restore_backup(
                spark, folder, day, scratch_folder(spark, "restored")
            )
            backups.verify_restored(restored, table, day)
    return backups.backup_report(spark, folder)


def _read_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_cells")
