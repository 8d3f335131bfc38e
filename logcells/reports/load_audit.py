"""Reports that preview a load's effect on a table or audit a completed load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.functions.keys import SALTED_KEY_LENGTH
from logcells.operators import json_logs, keyed_records, log_cells, pipe_logs, regions
from logcells.operators.shares import (
    reduce_cells,
    reduce_events,
    plan_line_partitions,
    estimate_tasks_for_cells,
)
from logcells.operators.versions import (
    cell_map,
    current_cells,
    current_cells_in_partition,
    current_value_where,
)
from logcells.schema import ACCEPTED, CELL_COLUMNS, CELL_KEY
from logcells.sinks.cell_table import CellTable
from logcells.sinks.commit_log import Commit
from logcells.sources.log_files import JSON_SUFFIX, PIPE_SUFFIX


def reconcile_inputs(
    json_lines: DataFrame, pipe_lines: DataFrame, records: DataFrame
) -> DataFrame:
    """Count all input rows by outcome: not scanned, rejected (by reason), or converted to cells."""

    def classify_rows(
        df: DataFrame, feed: str, suffix: str, cell_count: Column
    ) -> DataFrame:
        is_scanned = F.col("file_path").endswith(suffix)
        status = F.when(is_scanned, F.col("verdict")).otherwise("not_scanned")
        return df.select(
            F.lit(feed).alias("feed"),
            "file_path",
            status.alias("verdict"),
            F.when(status == ACCEPTED, cell_count).otherwise(0).alias("cells"),
        )

    parsed_json = json_logs.parse_validated(json_logs.validate(json_lines))
    validated_records = keyed_records.validate(records).withColumn(
        "file_path", F.lit("")
    )
    return (
        classify_rows(parsed_json, "json", JSON_SUFFIX, log_cells.cell_count())
        .union(
            classify_rows(pipe_logs.parse(pipe_lines), "pipe", PIPE_SUFFIX, F.lit(1))
        )
        .union(classify_rows(validated_records, "records", "", F.lit(1)))
        .groupBy("feed", "file_path", "verdict")
        .agg(F.count("*").alias("input_count"), F.sum("cells").alias("cell_count"))
    )


def preview_changes(json_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the cells per qualifier that a JSON load would insert, update or leave unchanged."""
    partition_plan = plan_line_partitions(json_lines)
    incoming = reduce_events(json_lines, log_cells.latest_cells, partition_plan)
    same_key_length = versions.filter(F.length("row_key") == SALTED_KEY_LENGTH)
    stored = current_cells(same_key_length).select(
        *CELL_KEY, F.col("cell_value").alias("stored"), F.lit(True).alias("is_stored")
    )
    unioned = incoming.select(*CELL_KEY, "cell_value").unionByName(
        stored, allowMissingColumns=True
    )
    # Both sides are deduplicated, so even a hot row key has at most two values per qualifier.
    stored_tasks = estimate_tasks_for_cells(
        versions.sparkSession, same_key_length.count()
    )
    tasks = (partition_plan.tasks or 0) + (stored_tasks or 0)
    partitioned = (
        unioned.repartition(tasks, "row_key")
        if tasks
        else unioned.repartition("row_key")
    )
    is_equal = F.col("cell_value") == F.col("stored")
    row_exists = F.isnotnull("row_exists")
    return (
        partitioned.groupBy(*CELL_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("cell_value", "stored", "is_stored"))
        )
        .withColumn(
            "row_exists", F.max("is_stored").over(Window.partitionBy("row_key"))
        )
        .filter(F.isnotnull("cell_value"))
        .groupBy("qualifier")
        .agg(
            F.count_if(~row_exists).alias("new_row_cells"),
            F.count_if(row_exists & is_equal.isNull()).alias("added_cells"),
            F.count_if(~is_equal).alias("changed_cells"),
            F.count_if(is_equal).alias("equal_cells"),
        )
    )


def forecast_host_load(
    cells_by_feed: Mapping[str, DataFrame], region_df: DataFrame
) -> DataFrame:
    """Count the regions, cells and bytes that a load would write, per feed and serving host.

    ``region_df`` contains the ``start_key`` and ``host_name`` of every region. Regions in
    transition between hosts are counted under a null host name.
    """
    cells = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(feed).alias("feed"),
                "row_key",
                regions.cell_bytes().alias("bytes"),
            )
            for feed, df in cells_by_feed.items()
        ),
    )
    feed_bytes = F.sum("byte_count").over(Window.partitionBy("feed"))
    return (
        regions.with_region_start(cells, regions.get_split_points(region_df))
        .groupBy("feed", F.col("region_start").alias("start_key"))
        .agg(F.count("*").alias("cells"), F.sum("bytes").alias("bytes"))
        .join(region_df, "start_key", "left")
        .groupBy("feed", "host_name")
        .agg(
            F.count("*").alias("region_count"),
            F.sum("cells").alias("cell_count"),
            F.sum("bytes").alias("byte_count"),
        )
        .withColumn("byte_share", F.col("byte_count") / feed_bytes)
    )


def cell_outcomes(table: CellTable, load: Commit) -> DataFrame:
    """Label each cell as of a load: ``untouched``, ``inserted``, ``updated`` or ``unchanged``."""
    versions = table.versions(load.number)
    previous_value = F.col("before")
    outcome = (
        F.when(F.col("load_no") != load.number, "untouched")
        .when(previous_value.isNull(), "inserted")
        .when(previous_value != F.col("cell_value"), "updated")
        .otherwise("unchanged")
    )
    cells = current_cells(
        versions, before=current_value_where(versions, F.col("load_no") < load.number)
    )
    return cells.select(*CELL_COLUMNS, outcome.alias("outcome"))


def cells_after_load(table: CellTable, load: Commit) -> DataFrame:
    """Return a snapshot of all cells as of a load, with ``from_load`` flagging those it wrote."""
    from_load = F.col("load_no") == load.number
    return table.current(load.number).select(
        *CELL_COLUMNS, from_load.alias("from_load")
    )


def written_rows(table: CellTable, load: Commit) -> DataFrame:
    """Return each full row a load wrote to, with its write count and whether it already existed."""
    return reduce_cells(
        table.versions_around(load), lambda df: _aggregate_written_rows(df, load)
    )


def _aggregate_written_rows(versions: DataFrame, load: Commit) -> DataFrame:
    in_load = F.col("load_no") == load.number
    cells = current_cells_in_partition(
        versions,
        new_writes=F.sum(F.when(in_load, F.col("writes"))),
        existed=F.bool_or(~in_load),
    )
    is_written = F.count("new_writes").over(Window.partitionBy("row_key")) > 0
    return (
        cells.withColumn("is_written", is_written)
        .filter("is_written")
        .groupBy("row_key")
        .agg(
            cell_map().alias("cells"),
            F.sum("new_writes").alias("write_count"),
            F.bool_or("existed").alias("existed"),
        )
    )


def last_writers(table: CellTable) -> DataFrame:
    """Return every current cell with the name of the load that wrote it."""
    return table.current().select(
        *CELL_KEY, "cell_value", table.load_name().alias("written_by")
    )
