"""Detect and repair drift between a cell table replica and its source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcells.errors import VerificationError
from logcells.operators.versions import (
    current_cells,
    filter_by_keys,
    current_value_where,
)
from logcells.reports.table_health import checksum_prefix, prefix_checksums
from logcells.schema import CELL_KEY
from logcells.sinks.cell_table import CellTable, Load
from logcells.storage import materialize


@dataclass(frozen=True)
class RepairResult:
    """The ``prefixes`` with checksum mismatches, and repaired ``cells`` with old and new values."""

    prefixes: DataFrame
    cells: DataFrame


def repair_replica(source: CellTable, replica: CellTable) -> RepairResult:
    """Sync every cell in ``replica`` to its current value in ``source``.

    Only key prefixes with mismatched checksums are compared. Missing and changed cells are
    upserted, then all versions of extra cells are deleted. If interrupted between the two steps, a
    rerun repairs the remaining differences. Raises if the checksums still differ after the repair.
    """
    source_versions = source.versions()
    replica_versions = replica.versions()
    expected_checksums = materialize(prefix_checksums(source_versions), "checksums")
    prefixes = materialize(
        _find_mismatched_prefixes(expected_checksums, replica_versions), "prefixes"
    )
    differences = materialize(
        _diff_cells(source_versions, replica_versions, prefixes), "differences"
    )

    is_extra = F.col("difference") == "extra"
    if not (cells_to_upsert := differences.filter(~is_extra)).isEmpty():
        replica.upsert(Load(cells_to_upsert, resolved=True))
    if not (keys_to_delete := differences.filter(is_extra).select(*CELL_KEY)).isEmpty():
        replica.keep_only(
            "repair",
            lambda versions: filter_by_keys(versions, keys_to_delete, keep=False),
        )

    repaired_versions = replica.versions()
    if mismatch := _find_mismatched_prefixes(
        expected_checksums, repaired_versions
    ).first():
        raise VerificationError(
            f"{replica.path} still differs under the prefix {mismatch.key_prefix!r}"
        )
    repaired_cells = current_cells(
        filter_by_keys(repaired_versions, differences.select(*CELL_KEY))
    )
    cells = differences.drop("cell_value").join(
        repaired_cells.select(*CELL_KEY, F.col("cell_value").alias("mended_value")),
        list(CELL_KEY),
        "left",
    )
    return RepairResult(prefixes, cells)


def _find_mismatched_prefixes(expected: DataFrame, versions: DataFrame) -> DataFrame:
    checksum_counts = (
        expected.union(prefix_checksums(versions)).groupBy(expected.columns).count()
    )
    return checksum_counts.filter("count = 1").select("key_prefix").distinct()


def _diff_cells(
    source_versions: DataFrame, replica_versions: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return cells whose current source and replica values differ, using a single aggregation."""
    combined = source_versions.withColumn("is_copy", F.lit(False)).union(
        replica_versions.withColumn("is_copy", F.lit(True))
    )
    candidates = filter_by_keys(
        combined.withColumn("key_prefix", checksum_prefix()), prefixes
    )
    source_value = F.col("cell_value")
    replica_value = F.col("copy_value")
    diff_type = (
        F.when(replica_value.isNull(), "missing")
        .when(source_value.isNull(), "extra")
        .otherwise("changed")
    )
    return (
        candidates.groupBy(*CELL_KEY)
        .agg(
            current_value_where(candidates, ~F.col("is_copy")).alias("cell_value"),
            current_value_where(candidates, F.col("is_copy")).alias("copy_value"),
        )
        .filter(~source_value.eqNullSafe(replica_value))
        .select(*CELL_KEY, diff_type.alias("difference"), replica_value, source_value)
    )
