"""Aggregate records by row key, in partitions whose size doesn't grow with the input.

Spark sizes tasks by a fixed number of partitions, or by compressed bytes. But a log line expands
to about twenty cells, which take over twenty times its size in a sort. So this module measures
the input and derives the task count from it. The measurements only affect load balancing: any
task count and any choice of hot keys give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.operators import json_logs
from logcells.operators.hot_keys import find_hot_key_hashes, partition_sample
from logcells.operators.log_cells import EVENT_COLUMNS
from logcells.storage import materialize

# Target partition sizes, each using about 200 MB of task memory.
LINE_BYTES_PER_TASK = 8 << 20
CELLS_PER_TASK = 500_000

# A transformation that never combines records with different row keys.
RowTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionPlan:
    """A task count, and the hashes of hot row keys that have too much data for a single task."""

    tasks: int | None = None
    hot_rows: Sequence[int] = ()

    def reduce(self, records: DataFrame, transform: RowTransform) -> DataFrame:
        """Apply ``transform``, partitioned so that grouping by ``row_key`` needs no extra shuffle.

        Records with hot keys skip the repartition and are reduced in their existing partitions.
        If there are hot keys, ``records`` is read twice.
        """
        if not self.tasks:
            return transform(records)
        if not self.hot_rows:
            return transform(records.repartition(self.tasks, "row_key"))
        is_hot = F.expr(f"xxhash64(row_key) IN ({', '.join(map(str, self.hot_rows))})")
        non_hot_records = records.filter(~is_hot).repartition(self.tasks, "row_key")
        return transform(non_hot_records).union(transform(records.filter(is_hot)))


def reduce_events(
    lines: DataFrame, transform: RowTransform, shares: PartitionPlan | None = None
) -> DataFrame:
    """Apply :meth:`PartitionPlan.reduce` to JSON events, shuffling before they expand into cells.

    ``transform`` receives ``EVENT_COLUMNS`` and ``identity_text``. Each line is parsed once, apart
    from the sample in :func:`plan_line_partitions`, which is called unless ``shares`` is given.
    """
    shares = shares or plan_line_partitions(lines)
    events = json_logs.parse_events(lines).select(*EVENT_COLUMNS, "identity_text")
    if shares.tasks:
        ext = F.map_filter("ext", lambda key, _: key != json_logs.LIST_KEY)
        events = events.withColumn("ext", ext)
    if shares.hot_rows:
        events = materialize(events, "events", small_splits=True)
    return shares.reduce(events, transform)


def plan_line_partitions(lines: DataFrame) -> PartitionPlan:
    """Build a partition plan by eagerly measuring JSON lines and sampling them for hot keys."""
    count, line_bytes = lines.agg(
        F.count("*"), F.sum(F.octet_length("raw_line"))
    ).first()
    task_count = estimate_tasks_for_lines(lines.sparkSession, line_bytes or 0)
    if not task_count:
        return PartitionPlan()
    sample = json_logs.parse_events(partition_sample(lines, count, task_count))
    return PartitionPlan(task_count, find_hot_key_hashes(sample, "row_key"))


def reduce_cells(cells: DataFrame, transform: RowTransform) -> DataFrame:
    """Apply :meth:`PartitionPlan.reduce` to cells or versions; eagerly counts and samples them."""
    count = cells.count()
    task_count = estimate_tasks_for_cells(cells.sparkSession, count)
    if not task_count:
        return transform(cells)
    sample = partition_sample(cells.select("row_key"), count, task_count)
    return PartitionPlan(task_count, find_hot_key_hashes(sample, "row_key")).reduce(
        cells, transform
    )


def estimate_tasks_for_cells(spark: SparkSession, count: int) -> int | None:
    """Estimate the task count for ``count`` cells; None if Spark's defaults suffice."""
    return _round_task_count(spark, count / CELLS_PER_TASK)


def estimate_tasks_for_lines(spark: SparkSession, line_bytes: int) -> int | None:
    """Estimate the task count for ``line_bytes`` of JSON; None if Spark's defaults suffice."""
    return _round_task_count(spark, line_bytes / LINE_BYTES_PER_TASK)


def _round_task_count(spark: SparkSession, shares: float) -> int | None:
    """Round up to a multiple of the core count, so no core is idle in the last wave of tasks."""
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(shares / cores) * cores if shares > 1 else None
