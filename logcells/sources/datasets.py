"""Read the Parquet datasets in a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcells import storage
from logcells.schema import AD_RECORD_SCHEMA, LINE_SCHEMA, RECORD_SCHEMA, VERSION_SCHEMA

SCHEMAS = {
    "json_log_lines": LINE_SCHEMA,
    "pipe_log_lines": LINE_SCHEMA,
    "log_files": "file_path string, modified_at timestamp_ntz",
    "cell_records": RECORD_SCHEMA,
    "stored_cells": VERSION_SCHEMA,
    "store_regions": "start_key string, end_key string, host_name string",
    "scan_requests": (
        "request_id bigint, uid string, uid2 string, tid string, tid2 string, event_type string, "
        "from_time timestamp_ntz, to_time timestamp_ntz"
    ),
    "ad_records": AD_RECORD_SCHEMA,
    "erasure_requests": "request_id bigint, account_id string, requested_at timestamp_ntz",
    "replica_cells": VERSION_SCHEMA,
    "line_mends": "mend_id bigint, file_path string, raw_line string, mended_line string",
}

SPREAD_SETTING = "spark.logcells.spreadLines"


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a dataset's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its schema from :data:`SCHEMAS`."""
    path = dataset_path(data_dir, name)
    size_bytes = storage.total_bytes(spark, path) if storage.exists(spark, path) else 0
    return storage.read_with_small_splits(
        spark,
        size_bytes,
        lambda session: session.read.schema(SCHEMAS[name]).parquet(path),
    )


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``json_log_lines``, repartitioning if :data:`SPREAD_SETTING` sets a partition count.

    Parsing a line costs far more than shuffling it, so repartitioning pays off for files with too
    few row groups to keep all cores busy.
    """
    lines = read_dataset(spark, data_dir, "json_log_lines")
    num_partitions = spark.conf.get(SPREAD_SETTING, None)
    return (
        lines.repartition(int(num_partitions), "line_id") if num_partitions else lines
    )
