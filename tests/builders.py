"""Test data builders and helpers. All IDs, addresses and malformed lines in tests are synthetic."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logcells.schema import LINE_SCHEMA
from logcells.session import changed_settings
from logcells.sinks.cell_table import Load
from logcells.sinks.commit_log import CommitLog

# 2025-03-09 02:30:00.120 UTC. This wall-clock time falls in New York's DST gap.
EVENT_TIME_MS = 1_741_487_400_120


class Killed(Exception):
    """Raised to simulate a process crash."""


def log_line(
    ti: object = EVENT_TIME_MS, data: Mapping | None = None, **ext: object
) -> str:
    """Build a valid JSON log line, adding or overriding fields in ``data`` and ``ext``."""
    ext = {"uid": "u1", "type": "show", "list": [{"pos": 1}], **ext}
    record = {"ti": ti, "data": {"ext": ext, **(data or {})}}
    return json.dumps(record, ensure_ascii=False, separators=(",", ":"))


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    rows = [(line_id, "a.log", line) for line_id, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def make_cell_load(spark: SparkSession, *cells: tuple[str, str, str]) -> Load:
    return Load(
        spark.createDataFrame(
            cells, "row_key string, qualifier string, cell_value string"
        )
    )


def write_logs(root: Path, files: Mapping[str, Iterable[str]]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(root)


def values(cells: DataFrame) -> dict[tuple[str, str], str]:
    rows = cells.collect()
    values_by_key = {(row.row_key, row.qualifier): row.cell_value for row in rows}
    assert len(values_by_key) == len(rows), "a cell appears twice"
    return values_by_key


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of queries run in this block. The list is populated on exit."""
    plans, label = [], uuid.uuid4().hex
    spark.sparkContext.setJobDescription(label)
    try:
        with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    recent = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(50)
    )
    queries = map(recent.apply, range(recent.size()))
    plans += (
        query.physicalPlanDescription()
        for query in queries
        if query.description() == label
    )


def read_cells_by_file(folder: str) -> list[list[tuple[bytes, ...]]]:
    """Read the cells of each non-empty Parquet file under ``folder`` as bytes, in stored order."""
    cells_by_file = []
    for path in Path(folder.removeprefix("file:")).rglob("*.parquet"):
        rows = (
            pq.ParquetFile(path)
            .read(["row_key", "qualifier", "cell_value"])
            .to_pylist()
        )
        cells_by_file.append(
            [tuple(text.encode() for text in row.values()) for row in rows]
        )
    return sorted(filter(None, cells_by_file))


@contextmanager
def killed_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
    """Raise :class:`Killed` immediately before or after the nth commit in this block."""
    original_commit = CommitLog.commit
    calls = []

    def commit_with_failure(*args, **kwargs):
        calls.append(None)
        if len(calls) != number:
            return original_commit(*args, **kwargs)
        if after:
            original_commit(*args, **kwargs)
        raise Killed

    with mock.patch.object(CommitLog, "commit", commit_with_failure):
        yield
