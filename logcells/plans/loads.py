"""Load logs and records into a cell table, by upsert or bulk load.

Both styles produce the same cells and commit atomically. An upsert skips the sort and, for JSON
logs, all shuffles, which suits frequent loads. A bulk load sorts cells into the table's regions,
so that readers can prune files by key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells import storage
from logcells.functions.text import or_empty
from logcells.functions.times import UTC
from logcells.operators import json_logs, keyed_records, log_cells
from logcells.plans import feeds
from logcells.plans.feeds import DEFAULT_LOAD_OPTIONS, LoadOptions
from logcells.schema import CELL_KEY
from logcells.sinks import bulk, client
from logcells.sinks.cell_table import CellTable, Load
from logcells.sinks.commit_log import Commit, write_datasets
from logcells.sources.log_files import (
    JSON_SUFFIX,
    PIPE_SUFFIX,
    LogFiles,
    balanced_file_splits,
)

logger = logging.getLogger(__name__)

LOADERS_BY_KIND = {
    "json": feeds.json_load,
    "pipe": feeds.pipe_load,
    "records": feeds.record_load,
    "ad_records": feeds.ad_record_load,
}
WRITERS_BY_STYLE = {"upsert": CellTable.upsert, "bulk": bulk.bulk_load}

# Allowed input locations for the pipe log job: the cluster's own file system or a mounted one.
PIPE_FOLDER_PREFIXES = ("hdfs:///", "file:/")

LOG_SUFFIXES = {"json": JSON_SUFFIX, "pipe": PIPE_SUFFIX}


@dataclass(frozen=True)
class LoadRequest:
    """The source, write style and options for a load.

    ``source`` is a single log folder for the kinds "json" and "pipe", and a DataFrame or Parquet
    path for "records" and "ad_records". ``name`` is an idempotency key: a table loads it only once.
    """

    kind: str
    style: str
    source: str | DataFrame
    name: str | None = None
    options: LoadOptions = DEFAULT_LOAD_OPTIONS

    def __post_init__(self) -> None:
        if self.kind not in LOADERS_BY_KIND:
            raise ValueError(
                f"unknown source kind {self.kind!r}; choose from {list(LOADERS_BY_KIND)}"
            )
        if self.style not in WRITERS_BY_STYLE:
            raise ValueError(
                f"unknown load style {self.style!r}; choose from {list(WRITERS_BY_STYLE)}"
            )


@storage.scratch_scope()
def load(table: CellTable, request: LoadRequest) -> Commit:
    """Run a single load. Its cells take precedence over existing versions in the table."""
    if request.name and (existing_commit := table.log.find(request.name)):
        logger.info("load %s was published before; skipped", request.name)
        return existing_commit
    source = request.source
    if request.kind in LOG_SUFFIXES:
        source = _read_logs(table.spark, request.source, LOG_SUFFIXES[request.kind])
    elif isinstance(source, str):
        source = table.spark.read.parquet(storage.escape_glob(source))
    build_load = LOADERS_BY_KIND[request.kind]
    write = WRITERS_BY_STYLE[request.style]
    if (request.kind, request.style) == ("json", "upsert"):
        build_load = feeds.json_writes_load
    with balanced_file_splits(table.spark):
        return write(table, build_load(source, request.options), request.name)


def load_in_order(table: CellTable, requests: Sequence[LoadRequest]) -> list[Commit]:
    """Run named loads sequentially. A restart resumes from the first uncommitted load."""
    names = {request.name for request in requests if request.name}
    if len(names) != len(requests):
        raise ValueError(
            "give each load its own name, so that a restart can tell which are done"
        )
    return [load(table, request) for request in requests]


def upsert_pipe_logs(
    folder: str,
    table: CellTable,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    allowed_prefixes: Sequence[str] = PIPE_FOLDER_PREFIXES,
) -> Commit:
    """Upsert one cell per line from the files under ``folder`` whose names end in ``log``.

    The path must include a file system scheme so that it resolves the same way on every node.
    """
    if not isinstance(folder, str) or not folder.startswith(tuple(allowed_prefixes)):
        raise ValueError(
            f"expected one folder starting with {' or '.join(allowed_prefixes)}"
        )
    return load(table, LoadRequest("pipe", "upsert", folder, options=options))


@storage.scratch_scope()
def stage_json_logs(
    spark: SparkSession,
    folder: str,
    staging_root: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    cumulative: bool = False,
) -> bulk.StagedLoad:
    """Stage all cell values from the ``.log`` files under ``folder`` without publishing them."""
    lines = _read_logs(spark, folder, JSON_SUFFIX)
    with balanced_file_splits(spark):
        return bulk.stage(
            feeds.json_versions_load(lines, options, cumulative), staging_root
        )


def publish_staged(staging_folder: str, table: CellTable, **publish_options) -> Commit:
    """Publish the staging folder of an earlier run; see :func:`logcells.sinks.bulk.publish`."""
    staged = bulk.StagedLoad.open(table.spark, staging_folder)
    return bulk.publish(staged, table, **publish_options)


def deliver_records(
    records: DataFrame,
    connect: client.ClientFactory,
    table_name: str,
    quarantine_root: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> int:
    """Send each valid keyed record to an external store as one write; return the write count.

    Invalid records are quarantined in a new folder under ``quarantine_root``.
    """
    rejects = feeds.record_load(records, options).side_data
    write_datasets(f"{quarantine_root}/{storage.new_job_id()}", rejects)
    return client.deliver(
        client.to_row_writes(keyed_records.cells(records)), connect, table_name
    )


@storage.scratch_scope()
def deliver_logs(
    spark: SparkSession,
    kind: str,
    folder: str,
    connect: client.ClientFactory,
    table_name: str,
    quarantine_root: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> int:
    """Send "json" or "pipe" logs to an external store; return the write count.

    Each item in a JSON line becomes one write with all its columns, and write order is preserved
    within a line. Pipe logs are deduplicated to one value per cell because tasks write concurrently.
    Rejected lines are quarantined in a new folder under ``quarantine_root``.
    """
    if kind not in LOG_SUFFIXES:
        raise ValueError(
            f"unknown kind of log {kind!r}; choose from {list(LOG_SUFFIXES)}"
        )
    lines = _read_logs(spark, folder, LOG_SUFFIXES[kind])
    with balanced_file_splits(spark):
        if kind == "json":
            writes, rejects = feeds.json_row_writes(lines, options)
        else:
            deduplicated = feeds.pipe_load(lines, options)
            writes, rejects = (
                client.to_row_writes(deduplicated.cells),
                deduplicated.side_data,
            )
        write_datasets(f"{quarantine_root}/{storage.new_job_id()}", rejects)
        return client.deliver(writes, connect, table_name)


def backfill_device_values(folder: str, table: CellTable, zone: str = UTC) -> Commit:
    """Backfill the ``device_`` cells of previously loaded JSON logs with the device's own values.

    By default, a load writes the list item's value to these cells. If the device has no value, the
    cell is set to an empty string. No other cells are rewritten, including similarly named ones
    from ``ext`` keys, and rejected lines aren't quarantined again.
    """
    events = json_logs.parse_events(_read_logs(table.spark, folder, JSON_SUFFIX), zone)
    top_ranked = F.max(F.struct(F.isnotnull("device_value"), "item_no", "device_value"))
    by_cell = log_cells.device_cells(events).groupBy(*CELL_KEY)
    cells = by_cell.agg(or_empty(top_ranked.device_value).alias("cell_value"))
    with balanced_file_splits(table.spark):
        return table.upsert(Load(cells, resolved=True))


def _read_logs(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    files = LogFiles.in_folder(spark, folder, suffix)
    logger.info("found %d files ending in %r below %s", files.count(), suffix, folder)
    return files.lines()
