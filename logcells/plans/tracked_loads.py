"""Incremental loads that track processed files so that later runs skip them.

The file manifest is published in the same commit as the files' cells, so an interruption at any
point neither loses a file nor loads one twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcells import storage
from logcells.operators import pipe_logs
from logcells.operators.versions import current_cells
from logcells.plans import feeds
from logcells.plans.feeds import DEFAULT_LOAD_OPTIONS, LoadOptions
from logcells.schema import ACCEPTED, CELL_KEY
from logcells.sinks.cell_table import CellTable, Load
from logcells.sinks.commit_log import Commit, write_datasets, write_parquet
from logcells.sources.log_files import (
    JSON_SUFFIX,
    LISTING_SCHEMA,
    PIPE_SUFFIX,
    LogFiles,
    balanced_file_splits,
)

JSON_FILES = "json_files"
PIPE_FILES = "pipe_files"

# Bounds driver memory: both this module and Spark's reader hold all file paths of a pass there.
FILES_PER_PASS = 10_000

_STRICT_LOAD_NAME = "strict-pipe-logs"
_PIPE_FILE_SCHEMA = (
    f"{LISTING_SCHEMA}, run_no int, status string, line_count bigint, bad_lines bigint, "
    "first_bad_line bigint"
)


@storage.scratch_scope()
def load_new_json_logs(
    folder: str,
    table: CellTable,
    through: date | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[Commit]:
    """Load the unprocessed ``.log`` files under ``folder``, one run per arrival day.

    A file's arrival day is its UTC modification date, and it must be complete by then. Files
    arriving after ``through`` are deferred. Later runs take precedence over earlier ones. Several
    days of a backlog are computed in one pass, then each day is committed atomically, in order.
    """
    files = LogFiles.in_folder(table.spark, folder, JSON_SUFFIX)
    new_files = files.listing().join(
        table.log.read(JSON_FILES, LISTING_SCHEMA), "file_path", "anti"
    )
    new_files = new_files.withColumn("load_day", F.to_date("modified_at"))
    if through:
        new_files = new_files.filter(F.col("load_day") <= through)
    new_files = storage.materialize(new_files, "new-files")
    return [
        commit
        for days in _group_days_into_passes(new_files)
        for commit in _load_days(files, new_files, days, table, options)
    ]


def cells_with_load_day(table: CellTable) -> DataFrame:
    """Return each current cell with its latest load day and the number of runs that wrote it."""
    day_by_load_no = {
        commit.number: commit.details["load_day"]
        for commit in table.log.live(JSON_FILES)
    }
    return current_cells(table.versions(), load_count=F.count("*")).select(
        *CELL_KEY,
        "cell_value",
        table.by_load_no(day_by_load_no).cast("date").alias("load_day"),
        "load_count",
    )


@storage.scratch_scope()
def load_pipe_logs_strictly(
    folder: str | LogFiles, table: CellTable, files_per_commit: int = FILES_PER_PASS
) -> list[Commit]:
    """Load pipe logs from a folder or ``LogFiles``, rejecting a whole file if any line is invalid.

    Previously loaded files are skipped, as are rejected files until they change. For each cell,
    the greatest file path and then the last line take precedence, regardless of load order.
    """
    has_explicit_files = isinstance(folder, LogFiles)
    files = (
        folder
        if has_explicit_files
        else LogFiles.in_folder(table.spark, folder, PIPE_SUFFIX)
    )
    file_status = read_pipe_file_status(table)
    pending_files = (
        files.listing()
        .join(file_status.filter(F.col("status") == "loaded"), "file_path", "anti")
        .join(file_status, ["file_path", "file_bytes", "modified_at"], "anti")
    )
    pending_files = storage.materialize(pending_files, "open-files")
    paths = (
        row.file_path for row in pending_files.orderBy("file_path").toLocalIterator()
    )

    commits = []
    while batch_paths := list(islice(paths, files_per_commit)):
        run_no = len(table.log.live(PIPE_FILES)) + 1
        listing = pending_files.withColumn("run_no", F.lit(run_no))
        with storage.scratch_scope(), balanced_file_splits(table.spark):
            load = _build_clean_files_load(files.only(batch_paths).lines(), listing)
            commits.append(
                table.upsert(
                    load, f"{_STRICT_LOAD_NAME}-run-{run_no}", _STRICT_LOAD_NAME
                )
            )
    return commits


def read_pipe_file_status(table: CellTable) -> DataFrame:
    """Return the latest status record for each file processed by the strict load."""
    entries = table.log.read(PIPE_FILES, _PIPE_FILE_SCHEMA)
    latest = F.max_by(F.struct(*entries.columns), "run_no").alias("latest")
    return entries.groupBy("file_path").agg(latest).select("latest.*")


def strict_load_report(table: CellTable) -> DataFrame:
    """Report each file's status, its bad lines, and how many current cells originate from it."""
    live_cell_counts = (
        table.current()
        .filter(table.load_name() == _STRICT_LOAD_NAME)
        .groupBy(F.col("origin").alias("file_path"))
        .agg(F.count("*").alias("live_cells"))
    )
    return (
        read_pipe_file_status(table)
        .join(live_cell_counts, "file_path", "left")
        .select(
            "file_path",
            "status",
            "line_count",
            "bad_lines",
            "first_bad_line",
            "live_cells",
        )
        .fillna({"live_cells": 0})
    )


def _group_days_into_passes(new: DataFrame) -> Iterator[list[date]]:
    """Yield ordered batches of arrival days with at most :data:`FILES_PER_PASS` files each.

    A single day that exceeds the limit forms its own batch.
    """
    days, file_count = [], 0
    for day, count in (
        new.groupBy("load_day").count().orderBy("load_day").toLocalIterator()
    ):
        if days and file_count + count > FILES_PER_PASS:
            yield days
            days, file_count = [], 0
        days.append(day)
        file_count += count
    if days:
        yield days


@storage.scratch_scope()
def _load_days(
    files: LogFiles,
    new: DataFrame,
    days: list[date],
    table: CellTable,
    options: LoadOptions,
) -> list[Commit]:
    spark, log = table.spark, table.log
    new = new.filter(F.col("load_day").between(days[0], days[-1]))
    paths = [row.file_path for row in new.select("file_path").collect()]
    arrivals = new.select("file_path", "load_day")
    if len(days) == 1:
        lines = files.only(paths).lines().withColumn("load_day", F.lit(days[0]))
    else:
        lines = files.only(paths).lines().join(F.broadcast(arrivals), "file_path")
    write_partitioned = partial(write_parquet, partition_by=["load_day"])
    with balanced_file_splits(spark):
        backlog = feeds.json_load(lines, options, by=["load_day"])
        datasets = {**backlog.datasets(keep=["load_day"]), JSON_FILES: new}
        output_paths = write_datasets(
            log.new_folder(), datasets, dict.fromkeys(datasets, write_partitioned)
        )

    commits = []
    for run_no, day in enumerate(
        map(date.isoformat, days), len(log.live(JSON_FILES)) + 1
    ):
        partition_paths = {
            dataset: f"{path}/load_day={day}"
            for dataset, [path] in output_paths.items()
        }
        folders = {
            name: [path]
            for name, path in partition_paths.items()
            if storage.exists(spark, path)
        }
        name = f"json-logs-run-{run_no}"
        commits.append(table.commit(name, folders, resolved=True, load_day=day))
    return commits


def _build_clean_files_load(lines: DataFrame, listing: DataFrame) -> Load:
    """Build a load with the cells of fully valid files, all bad lines, and each file's status.

    ``lines`` covers a single commit, so the number of files is bounded.
    """
    rejected_text = F.when(F.col("verdict") != ACCEPTED, F.col("raw_line"))
    parsed = pipe_logs.parse(lines).withColumn("raw_line", rejected_text)
    parsed = storage.materialize(parsed, "parsed-lines")
    file_status = storage.materialize(
        _summarize_bad_lines(parsed).join(listing, "file_path"), "checked-files"
    )
    clean_file_lines = parsed.join(
        F.broadcast(file_status.filter(F.col("status") == "loaded")),
        "file_path",
        "semi",
    )
    side_data = {**feeds.parsed_pipe_load(parsed).side_data, PIPE_FILES: file_status}
    return Load(
        feeds.parsed_pipe_load(clean_file_lines).cells, side_data, resolved=True
    )


def _summarize_bad_lines(parsed: DataFrame) -> DataFrame:
    """Count the bad lines in each file and find the line number of the first.

    Lines are pre-aggregated per block, so only block counts are sorted, never a file's lines.
    """
    line = F.col("position.line")
    is_bad = F.col("verdict") != ACCEPTED
    block_stats = parsed.groupBy(
        "file_path", F.col("position.block").alias("block")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(is_bad).alias("bad"),
        (F.min(F.when(is_bad, line)) - F.min(line) + 1).alias("first_bad"),
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    return (
        block_stats.withColumn(
            "first_bad", F.col("first_bad") + running_line_count - F.col("lines")
        )
        .groupBy("file_path")
        .agg(
            F.when(F.sum("bad") > 0, "refused").otherwise("loaded").alias("status"),
            F.sum("lines").alias("line_count"),
            F.sum("bad").alias("bad_lines"),
            F.min("first_bad").alias("first_bad_line"),
        )
    )
