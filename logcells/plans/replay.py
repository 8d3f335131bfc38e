"""Reload quarantined log lines after operators have corrected them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcells import storage
from logcells.functions.times import UTC
from logcells.operators import json_logs, pipe_logs
from logcells.operators.hot_keys import salted_left_join
from logcells.operators.scans import get_rows
from logcells.plans import feeds
from logcells.schema import ACCEPTED, SPREAD_COLUMN
from logcells.sinks.cell_table import REJECT_SCHEMA, REJECTS, CellTable
from logcells.sinks.commit_log import write_datasets

_LINE_KEY = ["feed", "file_path", "content"]
_LOADERS_BY_FEED = {"json": feeds.json_writes_load, "pipe": feeds.numbered_pipe_load}


def replay_quarantine(
    table: CellTable, corrections: DataFrame, zone: str = UTC
) -> DataFrame:
    """Load valid corrections of quarantined lines and remove those lines from quarantine.

    Each line uses the latest completed correction that matches its file path and text. JSON
    corrections load first, then pipe corrections, of which the latest takes precedence per cell.
    Lines leave quarantine only after both loads, so an interruption loses no data. Returns each
    distinct quarantined line with its verdicts, the number of copies still in quarantine
    (``held_lines``), and the row its correction was written to.
    """
    log = table.log
    snapshot = len(log.commits())
    quarantined = log.read(REJECTS, REJECT_SCHEMA, log.live(REJECTS, snapshot))
    validated = storage.materialize(
        _validate_corrections(quarantined, corrections, zone), "mends"
    )
    accepted = validated.filter(F.col("mend_verdict") == ACCEPTED)

    for feed, build_load in _LOADERS_BY_FEED.items():
        lines = accepted.filter(F.col("feed") == feed).select("line_id", "raw_line")
        if not lines.isEmpty():
            table.upsert(build_load(lines, feeds.LoadOptions("drop", zone)))
    if not accepted.isEmpty():
        indexed = quarantined.withColumn(SPREAD_COLUMN, F.col("_metadata.row_index"))
        joined = salted_left_join(
            indexed,
            accepted.select(*_LINE_KEY, "mend_verdict"),
            _LINE_KEY,
            SPREAD_COLUMN,
        )
        remaining = joined.filter(F.isnull("mend_verdict")).select(quarantined.columns)
        folders = write_datasets(log.new_folder(), {REJECTS: remaining})
        log.commit(f"replay-{storage.new_job_id()}", folders, replaces=snapshot)
    return _build_replay_report(validated, table)


def _validate_corrections(
    quarantined: DataFrame, corrections: DataFrame, zone: str
) -> DataFrame:
    """Join each distinct quarantined line to its latest correction, if any, and validate it.

    The correction's text is returned as ``raw_line`` and its id as ``line_id``.
    """
    latest = F.max(F.struct("mend_id", "mended_line"))
    latest_corrections = (
        corrections.filter(F.isnotnull("mended_line"))
        .groupBy("file_path", F.col("raw_line").alias("content"))
        .agg(latest.mend_id.alias("line_id"), latest.mended_line.alias("raw_line"))
    )
    lines = (
        quarantined.filter(F.col("feed").isin(*_LOADERS_BY_FEED))
        .groupBy(*_LINE_KEY)
        .agg(F.min("reason").alias("first_verdict"))
        .join(latest_corrections, ["file_path", "content"], "left")
    )
    correction_verdict = F.when(F.isnotnull("raw_line"), F.col("verdict")).alias(
        "mend_verdict"
    )
    row_key = F.when(F.col("verdict") == ACCEPTED, F.col("row_key")).alias("row_key")
    parsed_json = json_logs.parse_validated(
        json_logs.validate(lines.filter("feed = 'json'")), zone
    )
    parsed_pipe = pipe_logs.parse(lines.filter("feed = 'pipe'"))
    columns = [*lines.columns, correction_verdict, row_key]
    return parsed_json.select(columns).union(parsed_pipe.select(columns))


def _build_replay_report(validated: DataFrame, table: CellTable) -> DataFrame:
    quarantine_counts = table.rejects().groupBy(*_LINE_KEY).count()
    rows = get_rows(validated, table.versions()).select("row_key", "cells")
    return (
        salted_left_join(validated, rows, ["row_key"], "content")
        .join(quarantine_counts, _LINE_KEY, "left")
        .select(
            "feed",
            "file_path",
            F.col("content").alias("raw_line"),
            "first_verdict",
            "mend_verdict",
            F.zeroifnull("count").alias("held_lines"),
            "row_key",
            "cells",
        )
    )
