"""Tests for delivery through the client sink. The invalid records and lines are synthetic."""

from __future__ import annotations

import uuid
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from logcells.operators import keyed_records
from logcells.plans.loads import deliver_logs, deliver_records
from logcells.sinks.client import (
    RecordingClient,
    _batch_to_writes,
    to_row_writes,
    create_table,
    deliver,
    read_recorded_definition,
    read_recorded_deliveries,
)
from logcells.sources.literals import literal_records
from tests.builders import log_line, write_logs
from tests.compare import assert_rows


def make_failing_client(log_dir: Path, failing_put: int):
    """Return a client class whose nth ``put`` fails. Each connection logs to its own file."""

    class FailingClient:
        def __init__(self, table_name: str) -> None:
            self.notes = (log_dir / f"{table_name}-{uuid.uuid4().hex}").open("w")
            self.puts = 0

        def put(self, writes) -> None:
            self.puts += 1
            if self.puts == failing_put:
                raise ConnectionError("store unavailable")
            print(*(write.row_key for write in writes), file=self.notes)

        def close(self) -> None:
            print("closed", file=self.notes)
            self.notes.close()

    return FailingClient


@pytest.fixture
def cells(spark):
    records_df = literal_records(
        spark, [(f"k{i}", ("ext", "q", "v")) for i in range(10)]
    )
    return to_row_writes(keyed_records.cells(records_df)).repartition(1)


def test_delivers_valid_records_and_quarantines_invalid_records(spark, tmp_path):
    record = ("k", ("ext", "q", " two\nlines"))
    records_df = literal_records(spark, [record, record, ("k", ("ext", "q", None))])
    store_dir = f"file:{tmp_path}/dry run"
    assert (
        deliver_records(
            records_df, partial(RecordingClient, store_dir), "t", f"{tmp_path}/bad"
        )
        == 2
    )
    assert_rows(
        read_recorded_deliveries(spark, store_dir, "t"),
        [("k", "ext", "q", " two\nlines", 2)],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad/*/rejects")
    assert_rows(quarantined_df.select("input_id", "reason"), [(2, "null_field")])


def test_delivers_only_latest_value_per_cell_from_pipe_logs(spark, tmp_path):
    log_dir = write_logs(
        tmp_path / "pipe", {"a.log": ["k|q|3"], "b.log": ["k|q|2", "k|q|1", "k|"]}
    )
    store_dir = str(tmp_path / "store")
    connect = partial(RecordingClient, store_dir)
    assert deliver_logs(spark, "pipe", log_dir, connect, "t", f"{tmp_path}/bad") == 1
    assert_rows(
        read_recorded_deliveries(spark, store_dir, "t"), [("k", "ext", "q", "1", 1)]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bad/*/rejects").select("content"), [("k|",)]
    )


def test_delivers_one_write_per_list_item_in_order(spark, tmp_path):
    line = log_line(list=[{"pos": 3}, {"pos": 1}, {"pos": 1}])
    log_dir = write_logs(tmp_path / "json", {"a.log": [line, "torn"]})
    store_dir = str(tmp_path / "store")
    connect = partial(RecordingClient, store_dir)
    create_table(connect, "t", ["b", "a"])
    assert read_recorded_definition(spark, store_dir, "t") == (
        ["a", "b"],
        "ext",
        "snappy",
        2,
    )
    with pytest.raises(FileExistsError):
        create_table(connect, "t")

    assert deliver_logs(spark, "json", log_dir, connect, "t", f"{tmp_path}/bad") == 3
    common_cells = {
        "uid": "u1",
        "type": "show",
        "ip": "",
        "time": "2025-03-09T02:30:00",
    }
    received = [row.cells for row in spark.read.parquet(f"{store_dir}/t").collect()]
    assert received == [{**common_cells, "list_pos": pos} for pos in "311"]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bad/*/rejects").select("content"), [("torn",)]
    )


def test_retries_failed_batch_and_closes_all_connections(cells, tmp_path):
    assert (
        deliver(
            cells,
            make_failing_client(tmp_path, 3),
            "t",
            batch_size=2,
            backoff_seconds=0,
        )
        == 10
    )
    connection_logs = [path.read_text().split() for path in tmp_path.glob("t-*")]
    assert [log[-1] for log in connection_logs] == ["closed"] * 3
    sent_keys = sorted(key for log in connection_logs for key in log[:-1])
    assert sent_keys == [f"k{n}" for n in range(10)]


def test_job_fails_when_retries_are_exhausted(cells, tmp_path):
    with pytest.raises(PythonException, match="store unavailable"):
        deliver(
            cells, make_failing_client(tmp_path, 1), "t", attempts=2, backoff_seconds=0
        )
    assert [path.read_text() for path in tmp_path.glob("t-*")] == ["closed\n"] * 2


def test_arrow_batch_slices_convert_to_writes_losslessly():
    cells = [{"a": "1", "": " ｒ🌱\0"}, {}, None, {"b": None}, {"b": "", "a": "2"}]
    keys = ["k0", "k1", "k2", None, "k4"]
    map_array = pa.array(
        [*cells, [("q", "1"), ("q", "2")]], pa.map_(pa.string(), pa.string())
    )
    batch = pa.record_batch({"row_key": [*keys, "twice"], "cells": map_array})
    expected = [(key, "ext", columns) for key, columns in zip(keys, cells)]
    for start in range(5):
        for end in range(start + 1, 6):
            assert _batch_to_writes(batch[start:end]) == expected[start:end]
    with pytest.raises(KeyError, match="twice"):
        _batch_to_writes(batch)
