"""Queries that load keyed records, ad records or corrected lines and return the resulting state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.operators.regions import with_region_start
from logcells.plans import feeds
from logcells.plans.loads import LoadRequest, deliver_records, load
from logcells.plans.replay import replay_quarantine
from logcells.queries.trial_tables import (
    empty_table,
    read_store_split_points,
    create_stored_table,
)
from logcells.reports import load_audit
from logcells.sinks.client import RecordingClient, read_recorded_deliveries
from logcells.sources.datasets import read_dataset, read_json_lines
from logcells.sources.log_files import JSON_SUFFIX, PIPE_SUFFIX, with_numbered_positions
from logcells.storage import scratch_folder


def record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the keyed records into the stored cells and return every cell with its outcome."""
    table = create_stored_table(spark, data_dir)
    records = read_dataset(spark, data_dir, "cell_records")
    return load_audit.cell_outcomes(
        table, load(table, LoadRequest("records", "upsert", records))
    )


def record_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load keyed records into the store's regions and return every cell with its region."""
    table = create_stored_table(
        spark, data_dir, read_store_split_points(spark, data_dir)
    )
    load(
        table,
        LoadRequest("records", "bulk", read_dataset(spark, data_dir, "cell_records")),
    )
    return with_region_start(table.cells(), table.split_points)


def record_client_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run sending the keyed records to an external store and return the recorded writes."""
    folder = scratch_folder(spark, "delivery")
    records = read_dataset(spark, data_dir, "cell_records")
    deliver_records(
        records, partial(RecordingClient, folder), "cells", f"{folder}/quarantine"
    )
    return read_recorded_deliveries(spark, folder, "cells")


def ad_record_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the ad records into an empty table and return its cells."""
    table = empty_table(spark)
    load(
        table,
        LoadRequest("ad_records", "bulk", read_dataset(spark, data_dir, "ad_records")),
    )
    return table.cells()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON and pipe logs, replay quarantined lines with corrections, and report each outcome."""
    table = empty_table(spark)
    file_path = F.col("file_path")
    json_lines = read_json_lines(spark, data_dir).filter(
        file_path.endswith(JSON_SUFFIX)
    )
    pipe_lines = read_dataset(spark, data_dir, "pipe_log_lines").filter(
        file_path.endswith(PIPE_SUFFIX)
    )
    table.upsert(feeds.json_writes_load(json_lines))
    table.upsert(feeds.pipe_load(with_numbered_positions(pipe_lines)))
    return replay_quarantine(table, read_dataset(spark, data_dir, "line_mends"))
