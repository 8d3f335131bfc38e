"""Report the source file and line number of each line that a load would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcells.operators import json_logs, pipe_logs
from logcells.schema import ACCEPTED
from logcells.storage import materialize

_VALIDATORS_BY_FEED = {"json": json_logs.validate, "pipe": pipe_logs.parse}
_BLOCK_KEY = ["file_path", "block"]


def locate_rejects(lines: DataFrame, feed: str) -> DataFrame:
    """Return ``file_path``, ``line_no`` (1-based), ``reason`` and ``raw_line`` per rejected line.

    ``lines`` is the output of :meth:`~logcells.sources.log_files.LogFiles.lines`, and ``feed`` is
    "json" or "pipe". Files are read once, with large files split across tasks. Only rejected lines
    and one line count per block are shuffled; the counts give each block's starting line number.
    """
    if feed not in _VALIDATORS_BY_FEED:
        raise ValueError(
            f"unknown feed {feed!r}; choose from {list(_VALIDATORS_BY_FEED)}"
        )
    reject = F.struct("position.line", F.col("verdict").alias("reason"), "raw_line")
    line_counts = materialize(
        _VALIDATORS_BY_FEED[feed](lines)
        .withColumn("block", F.col("position.block"))
        .groupBy(
            *_BLOCK_KEY, F.when(F.col("verdict") != ACCEPTED, reject).alias("reject")
        )
        .agg(F.min("position.line").alias("first"), F.count("*").alias("lines")),
        "line-tallies",
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    preceding_lines = F.sum("lines").over(file_window) - F.col("lines")
    block_offsets = (
        line_counts.groupBy(*_BLOCK_KEY)
        .agg(F.min("first").alias("first"), F.sum("lines").alias("lines"))
        .select(*_BLOCK_KEY, (preceding_lines + 1 - F.col("first")).alias("shift"))
    )
    line_no = (F.col("reject.line") + F.col("shift")).alias("line_no")
    rejects = line_counts.filter(F.isnotnull("reject")).join(block_offsets, _BLOCK_KEY)
    return rejects.select("file_path", line_no, "reject.reason", "reject.raw_line")
