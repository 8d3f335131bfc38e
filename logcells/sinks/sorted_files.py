"""Write cells as sorted Parquet files with non-overlapping ranges."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.functions.keys import key_hour
from logcells.operators.regions import with_region
from logcells.schema import SPREAD_COLUMN
from logcells.session import default_settings
from logcells.sinks.commit_log import write_parquet

CELL_ORDER = ("row_key", "qualifier", "cell_value")


def parallelize_small_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower AQE's minimum partition size so that small loads are written by multiple tasks.

    Even a small load writes one file per region, which is slow in a single task. This changes the
    session config, so enter the context before starting any writer threads.
    """
    return default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    )


def range_partition(
    rows: DataFrame, sort_columns: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Range-partition by ``sort_columns`` into ``tasks`` partitions, or let Spark pick the count."""
    return (
        rows.repartitionByRange(tasks, *sort_columns)
        if tasks
        else rows.repartitionByRange(*sort_columns)
    )


def write_sorted(
    cells: DataFrame,
    path: str,
    split_points: Sequence[str] | None = None,
    ranged: bool = False,
    tasks: int | None = None,
) -> None:
    """Write cells sorted bytewise by row key, qualifier and value.

    With ``split_points``, the output is partitioned by region, so no file crosses a region boundary
    and keys with the same salt are colocated. Tasks get equal-sized ranges rather than whole
    regions, so a skewed region is written by many tasks as consecutive files. Set ``ranged`` if
    the cells are already range-partitioned.
    """
    if not ranged:
        tiebreakers = [SPREAD_COLUMN] if SPREAD_COLUMN in cells.columns else []
        cells = range_partition(cells, [*CELL_ORDER, *tiebreakers], tasks).drop(
            SPREAD_COLUMN
        )
    if split_points is None:
        write_parquet(cells.sortWithinPartitions(*CELL_ORDER), path)
    else:
        write_by_region(cells, path, split_points)


def write_by_region(cells: DataFrame, path: str, split_points: Sequence[str]) -> None:
    """Write each task's cells as one sorted file per region.

    Keys within a salt are in time order, so Parquet statistics on the added ``key_hour`` column
    let time range scans skip most row groups and pages.
    """
    cells_with_region = with_region(cells, split_points)
    # The sort must start with the partition column, or the writer re-sorts by that column alone.
    sorted_cells = cells_with_region.sortWithinPartitions("region", *CELL_ORDER)
    write_parquet(
        sorted_cells.withColumn("key_hour", key_hour(F.col("row_key"))),
        path,
        ["region"],
    )
