"""Reports on the logs and the loads they would produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.operators import keyed_records, log_cells, pipe_logs
from logcells.operators.shares import reduce_events
from logcells.plans import feeds
from logcells.reports import audience, estimates, load_audit, log_quality
from logcells.sources.datasets import read_dataset, read_json_lines
from logcells.sources.log_files import JSON_SUFFIX, PIPE_SUFFIX, with_numbered_positions


def sorted_cell_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the JSON and pipe log cells in the global sort order required by bulk load files."""
    pipe_lines = read_dataset(spark, data_dir, "pipe_log_lines")
    return log_quality.sorted_cell_positions(
        read_json_lines(spark, data_dir), pipe_lines
    )


def salt_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly the JSON logs are distributed across salts."""
    return log_quality.salt_balance(read_json_lines(spark, data_dir))


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row keys where distinct lines overwrite each other."""
    return log_quality.row_key_collisions(read_json_lines(spark, data_dir))


def overwritten_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per qualifier, the values overwritten because items and lines share a row key."""
    return log_quality.overwritten_values(read_json_lines(spark, data_dir))


def json_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys in the logs with their locations, types and first occurrence."""
    return log_quality.key_catalog(read_json_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far event time lags behind arrival in each day's files."""
    log_files = read_dataset(spark, data_dir, "log_files")
    return log_quality.late_arrivals(read_json_lines(spark, data_dir), log_files)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all input lines and records with their load outcomes, per feed and file."""
    return load_audit.reconcile_inputs(
        read_json_lines(spark, data_dir),
        read_dataset(spark, data_dir, "pipe_log_lines"),
        read_dataset(spark, data_dir, "cell_records"),
    )


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that loading the ``.log`` files would make to the stored cells."""
    lines = _filter_by_suffix(read_json_lines(spark, data_dir), JSON_SUFFIX)
    return load_audit.preview_changes(
        lines, read_dataset(spark, data_dir, "stored_cells")
    )


def host_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the distribution of pending JSON, pipe and record loads across the store's hosts."""
    json_lines = _filter_by_suffix(read_json_lines(spark, data_dir), JSON_SUFFIX)
    pipe_lines = _filter_by_suffix(
        read_dataset(spark, data_dir, "pipe_log_lines"), PIPE_SUFFIX
    )
    cells_by_feed = {
        "json": reduce_events(json_lines, log_cells.latest_cells),
        "pipe": feeds.pipe_load(with_numbered_positions(pipe_lines)).cells,
        "records": feeds.record_load(
            read_dataset(spark, data_dir, "cell_records")
        ).cells,
    }
    return load_audit.forecast_host_load(
        cells_by_feed, read_dataset(spark, data_dir, "store_regions")
    )


def sdk_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of each SDK version."""
    return audience.sdk_version_adoption(read_json_lines(spark, data_dir))


def log_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting at inactivity gaps of more than 30 minutes."""
    return audience.user_sessions(read_json_lines(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of account and device ids linked by log lines."""
    return audience.identity_components(read_json_lines(spark, data_dir))


def approx_sort_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99 row keys that split the JSON log cells into 100 equal-sized ranges."""
    return estimates.sort_boundaries(read_json_lines(spark, data_dir))


def approx_hot_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which row keys receive at least 0.2% of the pending pipe and record upserts."""
    pipe_cells = pipe_logs.cells(read_dataset(spark, data_dir, "pipe_log_lines"))
    record_cells = keyed_records.cells(read_dataset(spark, data_dir, "cell_records"))
    writes = pipe_cells.select("row_key").union(record_cells.select("row_key"))
    return estimates.hot_row_keys(writes)


def _filter_by_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.filter(F.col("file_path").endswith(suffix))
