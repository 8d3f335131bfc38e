"""Upsert streaming log lines into a cell table.

All batches of a stream have the precedence of a single load, with conflicts resolved by line order.
The result is therefore independent of batch boundaries and batch order. If another load or stream
writes a cell between batches, it overrides this stream's earlier writes to that cell and is
overridden by its later ones.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logcells.operators.versions import current_cells
from logcells.plans import feeds
from logcells.plans.feeds import DEFAULT_LOAD_OPTIONS, LoadOptions
from logcells.schema import CELL_KEY
from logcells.sinks.cell_table import CellTable
from logcells.sources.log_files import with_positions
from logcells.storage import materialize
from logcells.streaming.batches import for_each_batch_once


def ingest_json_lines(
    lines: DataFrame,
    table: CellTable,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    name: str = "json-stream",
    interval: str | None = None,
) -> StreamingQuery:
    """Validate, key, flatten and upsert JSON lines; quarantine rejected lines with their batch."""

    def upsert_batch(batch_df: DataFrame, commit_name: str) -> None:
        table.upsert(
            feeds.json_writes_load(batch_df, options), commit_name, part_of=name
        )

    return for_each_batch_once(lines, table.log, name, upsert_batch, interval)


def ingest_pipe_lines(
    lines: DataFrame,
    table: CellTable,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    name: str = "pipe-stream",
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert pipe-delimited lines; quarantine rejected lines with their batch.

    For numbered lines, the highest ``line_id`` takes precedence for a cell and each ID is applied
    only once. For lines from :func:`~logcells.sources.streams.log_stream`, the file path that sorts
    last takes precedence, then the later line within that file.
    """

    def upsert_batch(batch_df: DataFrame, commit_name: str) -> None:
        if "line_id" in batch_df.columns:
            _upsert_new_lines(batch_df, table, options, name, commit_name)
        else:
            table.upsert(
                feeds.pipe_load(with_positions(batch_df), options),
                commit_name,
                part_of=name,
            )

    return for_each_batch_once(lines, table.log, name, upsert_batch, interval)


def pipe_cell_states(table: CellTable) -> DataFrame:
    """Return the cells written by numbered pipe lines, with their last line ID and write count."""
    cells = current_cells(table.versions(), write_count=F.sum("writes"))
    return cells.select(
        *CELL_KEY, "cell_value", F.col("seq").alias("last_line_id"), "write_count"
    )


def _upsert_new_lines(
    batch_df: DataFrame,
    table: CellTable,
    options: LoadOptions,
    name: str,
    commit_name: str,
) -> None:
    """Commit unseen lines with their IDs, checking only commits whose ID ranges overlap."""
    ids_dataset, log = f"{name}-line-ids", table.log
    min_id, max_id = batch_df.agg(
        F.zeroifnull(F.min("line_id")), F.zeroifnull(F.max("line_id"))
    ).first()
    overlapping_commits = [
        commit
        for commit in log.live(ids_dataset)
        if commit.details["first_id"] <= max_id and min_id <= commit.details["last_id"]
    ]
    seen_ids = log.read(ids_dataset, "line_id bigint", overlapping_commits)
    new_lines = materialize(
        batch_df.distinct().join(seen_ids, "line_id", "anti"), "new-lines"
    )
    load = feeds.numbered_pipe_load(new_lines, options)
    load = replace(
        load, side_data={**load.side_data, ids_dataset: new_lines.select("line_id")}
    )
    table.upsert(load, commit_name, part_of=name, first_id=min_id, last_id=max_id)
