"""Running counts of lines, items and cells per event hour and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logcells.functions.times import start_of_hour
from logcells.operators import json_logs, log_cells
from logcells.sinks.commit_log import CommitLog
from logcells.streaming.batches import MergedDataset, for_each_batch_once

_SCHEMA = (
    "hour_start timestamp_ntz, event_type string, "
    "line_count bigint, item_count bigint, cell_count bigint"
)


def count_hourly(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Add each batch's counts to the table at ``path``. The job keeps no other state."""
    counts = _counts(lines.sparkSession, path)

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        counts_per_line = json_logs.parse_events(batch_df).select(
            start_of_hour(F.col("event_time")).alias("hour_start"),
            F.col("ext")["type"].alias("event_type"),
            F.lit(1).alias("line_count"),
            "item_count",
            log_cells.cell_count().alias("cell_count"),
        )
        counts.add(_sum_counts(counts_per_line), commit_name)

    return for_each_batch_once(
        lines, counts.log, "hourly-counts", process_batch, interval
    )


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the hourly counts as of the last committed batch."""
    return _counts(spark, path).read()


def _counts(spark: SparkSession, path: str) -> MergedDataset:
    return MergedDataset(CommitLog(spark, path), "counts", _SCHEMA, _sum_counts)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "event_type").agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "item_count", "cell_count")
        )
    )
