"""Create an initial full backup and daily incremental backups of a cell table, and restore them.

Backups use their own commit log, separate from the table's. Each commit records the period it
covers, so backups are atomic and no version is backed up twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcells import storage
from logcells.errors import VerificationError
from logcells.operators.versions import version_rank_struct
from logcells.reports.table_health import cell_fingerprint
from logcells.schema import CELL_COLUMNS, CELL_KEY
from logcells.sinks.cell_table import STORED_SCHEMA, CellTable
from logcells.sinks.commit_log import Commit, CommitLog, write_partitioned

_VERSIONS_DATASET = "versions"
_CONTENT_COLUMNS = (*CELL_COLUMNS, "written_at")
_RANK_COLUMNS = ("load_no", "origin", "seq")


def create_daily_backups(
    table: CellTable, backup_folder: str, through: date
) -> list[Commit]:
    """Create one backup per day with new versions, up to the last complete day, ``through``.

    Versions are partitioned by the UTC date of ``written_at``. Multiple days are read in one pass.
    Versions that are later purged or erased from the table remain in the backups.
    """
    log = CommitLog(table.spark, backup_folder)
    watermark = max((commit.details["day"] for commit in log.commits()), default=None)
    snapshot = len(table.log.commits())
    in_period = (_backup_day() <= through) & (
        F.lit(watermark is None) | (_backup_day() > F.lit(watermark).cast("date"))
    )
    new_versions = (
        table.versions(snapshot)
        .filter(in_period)
        .groupBy(*_CONTENT_COLUMNS, *_RANK_COLUMNS)
    )
    new_versions = new_versions.agg(F.sum("writes").alias("writes"), _backup_day())

    commits = []
    for day, path in sorted(
        write_partitioned(new_versions, log.new_folder(), "backup_day").items()
    ):
        details = {
            "after_day": watermark,
            "day": day,
            "bytes": storage.total_bytes(table.spark, path),
        }
        details |= {"table_commits": snapshot, "split_points": table.split_points}
        commits.append(
            log.commit(f"backup-{day}", {_VERSIONS_DATASET: [path]}, **details)
        )
        watermark = day
    return commits


def restore_backup(
    spark: SparkSession, backup_folder: str, day: date, new_table_path: str
) -> CellTable:
    """Restore all backups through ``day`` into a new table. Raises if any is incomplete."""
    log = CommitLog(spark, backup_folder)
    last_backup = log.find(f"backup-{day}")
    if last_backup is None:
        raise FileNotFoundError(
            f"{backup_folder} has no unbroken series of backups up to {day}"
        )
    backup_chain = log.live(_VERSIONS_DATASET, last_backup.number)
    for commit, path in zip(backup_chain, log.folders(_VERSIONS_DATASET, backup_chain)):
        size = storage.total_bytes(spark, path) if storage.exists(spark, path) else None
        if size != commit.details["bytes"]:
            raise VerificationError(f"{commit.name} in {backup_folder} is incomplete")

    # Offset load numbers so restored loads keep their order but rank below all future loads.
    rebased_load_no = F.col("load_no") - last_backup.details["table_commits"]
    versions = log.read(_VERSIONS_DATASET, STORED_SCHEMA, backup_chain).withColumn(
        "load_no", rebased_load_no
    )
    table = CellTable.create(spark, new_table_path, last_backup.details["split_points"])
    table.rewrite("restore-backup", lambda _: versions)
    return table


def verify_restored(restored: CellTable, source: CellTable, day: date) -> None:
    """Raise if ``restored`` is missing any version in ``source`` written on or before ``day``."""
    expected = (
        source.versions()
        .filter(_backup_day() <= day)
        .select(*_CONTENT_COLUMNS)
        .distinct()
    )
    if missing := expected.join(
        restored.versions(), list(_CONTENT_COLUMNS), "anti"
    ).first():
        raise VerificationError(
            f"{restored.path} lacks a version of the row {missing.row_key!r}"
        )


def backup_report(spark: SparkSession, backup_folder: str) -> DataFrame:
    """Report each backup's version count, and the row count, cell count and checksum it restores.

    Each backup is read only once: totals are accumulated from daily deltas.
    """
    versions = CommitLog(spark, backup_folder).read(_VERSIONS_DATASET, STORED_SCHEMA)
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("backup_day")
    previous_fingerprint = F.lag("fingerprint").over(cell_window)
    cumulative_window = Window.orderBy("backup_day")
    return (
        versions.groupBy(*CELL_KEY, _backup_day())
        .agg(
            F.max(version_rank_struct(versions)).alias("best"),
            F.count("*").alias("versions"),
        )
        .withColumn("cell_value", F.max("best").over(cell_window).cell_value)
        .withColumn("fingerprint", cell_fingerprint())
        .withColumn("before", previous_fingerprint)
        .groupBy("row_key", "backup_day")
        .agg(
            F.sum("versions").alias("versions"),
            F.count_if(F.isnull("before")).alias("new_cells"),
            F.bit_xor(F.col("fingerprint").bitwiseXOR(F.zeroifnull("before"))).alias(
                "change"
            ),
        )
        .withColumn(
            "is_new_row",
            F.row_number().over(cumulative_window.partitionBy("row_key")) == 1,
        )
        .groupBy("backup_day")
        .agg(
            F.sum("versions").alias("saved_versions"),
            F.sum(F.count_if("is_new_row")).over(cumulative_window).alias("row_count"),
            F.sum(F.sum("new_cells")).over(cumulative_window).alias("cell_count"),
            F.bit_xor(F.bit_xor("change")).over(cumulative_window).alias("checksum"),
        )
    )


def _backup_day() -> Column:
    return F.col("written_at").cast("date").alias("backup_day")
