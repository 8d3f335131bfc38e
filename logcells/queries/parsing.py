"""Queries for each stage of parsing log lines into cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcells.functions import keys
from logcells.operators import json_logs, log_cells, pipe_logs
from logcells.operators.shares import reduce_events
from logcells.schema import CELL_COLUMNS
from logcells.sources.datasets import read_dataset, read_json_lines


def log_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation rule that each JSON line fails, or ``accepted``."""
    return json_logs.validate(read_json_lines(spark, data_dir)).select(
        "line_id", "verdict"
    )


def log_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract time, SDK versions, device and ext fields from JSON lines with a time and data."""
    envelopes = json_logs.parse_envelopes(read_json_lines(spark, data_dir))
    return envelopes.select("line_id", "event_time", "v", "v2", "device", "ext")


def pipe_log_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each pipe-delimited line into a cell or a rejection reason."""
    lines = read_dataset(spark, data_dir, "pipe_log_lines")
    return pipe_logs.parse(lines).select("line_id", "verdict", *CELL_COLUMNS)


def log_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity, identity hash, salt and row key of each accepted line."""
    events = _read_events(spark, data_dir)
    salt = keys.salt(events.row_key).alias("salt")
    return events.select("line_id", "identity_text", "identity_hash", salt, "row_key")


def log_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accepted line's list into one row per object, with its fields as strings."""
    items = log_cells.list_items(_read_events(spark, data_dir))
    return items.select("line_id", "item_no", "list_index", "item_fields")


def log_item_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell written by each list item, with its line, item and column group."""
    cells = log_cells.item_cells(_read_events(spark, data_dir))
    return cells.select(
        "line_id", "item_no", "group_no", "row_key", "qualifier", "cell_value"
    )


def log_row_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one multi-column row mutation per list item."""
    mutations = log_cells.row_mutations(_read_events(spark, data_dir))
    return mutations.select("line_id", "item_no", "row_key", "cells")


def log_keyed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each list item, the sorted columns of that item and all preceding items."""
    column_lists = log_cells.keyed_columns(_read_events(spark, data_dir))
    return column_lists.select("line_id", "item_no", "row_key", "cols")


def log_cumulative_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct cell in the cumulative column lists."""
    return reduce_events(
        read_json_lines(spark, data_dir), log_cells.distinct_cells
    ).drop("seq")


def log_device_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item value written to each device column alongside the original device value."""
    cells = log_cells.device_cells(_read_events(spark, data_dir))
    return cells.select(
        "line_id", "item_no", "row_key", "qualifier", "item_value", "device_value"
    )


def log_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each cell in the JSON logs."""
    cells = reduce_events(read_json_lines(spark, data_dir), log_cells.latest_cells)
    return cells.select(*CELL_COLUMNS)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_logs.parse_events(read_json_lines(spark, data_dir))
