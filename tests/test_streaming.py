"""Tests that streaming results are unaffected by restarts. Malformed lines are synthetic."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logcells.plans import maintenance, tracked_loads
from logcells.schema import AD_RECORD_SCHEMA, LINE_SCHEMA
from logcells.sources.streams import log_stream, parquet_stream
from logcells.streaming import batches, click_match, dedup, hourly_counts, ingest
from tests import plain_model as model
from tests.builders import (
    EVENT_TIME_MS,
    make_cell_load,
    killed_at_commit,
    log_line,
    values,
    write_logs,
)
from tests.compare import assert_rows


class MicroBatchSource:
    """A Parquet streaming source where each ``deliver`` call produces one micro-batch."""

    def __init__(self, spark, source_dir, schema: str) -> None:
        source_dir.mkdir()
        self.folder = source_dir
        self.schema = to_arrow_schema(StructType.fromDDL(schema))
        self.stream = parquet_stream(spark, str(source_dir), schema, files_per_batch=1)
        self.deliveries = 0

    def deliver(self, *rows: dict) -> None:
        self.deliveries += 1
        path = self.folder / f"{self.deliveries}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), self.schema), path)
        os.utime(path, (self.deliveries, self.deliveries))

    def deliver_lines(self, lines: dict[int, str]) -> None:
        self.deliver(
            *({"line_id": line_id, "raw_line": line} for line_id, line in lines.items())
        )


@pytest.fixture
def inbox(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA)


def drain_with_restarts(start_query) -> None:
    """Crash just after the first batch commit and just before the second, then run to completion."""
    for after_commit in (True, False):
        with killed_at_commit(after=after_commit), pytest.raises(
            StreamingQueryException, match="Killed"
        ):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_json_ingest_resolves_latest_cells_across_batches(spark, table, inbox):
    lines = [
        log_line(list=[{}, {"pos": 1}]),
        "torn",
        log_line(list=[{"pos": 9}], n=1),
        "",
    ]
    key = model.row_key(lines[0])
    table.upsert(
        make_cell_load(spark, (key, "list_pos", "stored"), (key, "kept", "stored"))
    )
    inbox.deliver_lines({0: lines[0], 1: lines[1]})
    inbox.deliver_lines({2: lines[2], 3: lines[3]})
    drain_with_restarts(lambda: ingest.ingest_json_lines(inbox.stream, table))
    assert values(table.cells()) == {
        **model.latest_cells(lines),
        (key, "kept"): "stored",
    }
    assert_rows(
        table.rejects().select("input_id", "reason"),
        [(1, "malformed"), (3, "blank_line")],
    )


def test_pipe_upsert_keeps_highest_line_id_across_compaction(table, inbox):
    inbox.deliver_lines({7: "k|q|newest", 3: "k|q|x"})
    inbox.deliver_lines({5: "k|q|x", 6: "k|q|"})
    drain_with_restarts(lambda: ingest.ingest_pipe_lines(inbox.stream, table))
    maintenance.compact(table)
    inbox.deliver_lines({1: "k|q|z", 2: "k||v"})
    ingest.ingest_pipe_lines(inbox.stream, table).awaitTermination()
    assert_rows(
        ingest.pipe_cell_states(table),
        [("k", "q", "newest", 7, 4), ("k", "", "v", 2, 1)],
    )
    assert_rows(table.rejects().select("input_id"), [(6,)])


def test_log_stream_reads_nested_directories(spark, table, tmp_path):
    root = tmp_path / "logs [new]"
    write_logs(
        root / "json",
        {"a/b c.log": [log_line(), "torn"], "backlog": [log_line(uid="x")]},
    )
    json_lines = log_stream(spark, str(root / "json"), ".log")
    ingest.ingest_json_lines(json_lines, table).awaitTermination()
    for late_file in ({"z/log": ["k|q|9", "k|q|1"]}, {"a/log": ["k|q|5", "k|r|5"]}):
        pipe_lines = log_stream(spark, write_logs(root / "pipe", late_file), "log")
        ingest.ingest_pipe_lines(pipe_lines, table).awaitTermination()
    expected = {**model.latest_cells([log_line()]), ("k", "q"): "1", ("k", "r"): "5"}
    assert values(table.cells()) == expected
    assert_rows(table.rejects().select("file_path", "content"), [("a/b c.log", "torn")])

    dedup_path = str(tmp_path / "distinct")
    dedup.deduplicate_lines(
        json_lines, dedup_path, state_partitions=2
    ).awaitTermination()
    assert dedup.read_distinct_lines(spark, dedup_path).count() == 1

    write_logs(root / "json", {"_late/d.log": [log_line()]})
    with pytest.raises(ValueError, match="_late/d.log"):
        ingest.ingest_json_lines(json_lines, table)


def test_stream_overrides_interleaved_strict_load_and_deduplicates_line_ids(
    table, inbox, tmp_path
):
    inbox.deliver_lines({7: "k|q|first", 8: "k|r|once", 9: "torn"})
    ingest.ingest_pipe_lines(inbox.stream, table).awaitTermination()
    tracked_loads.load_pipe_logs_strictly(
        write_logs(tmp_path / "logs", {"log": ["k|q|second"]}), table
    )
    inbox.deliver_lines({8: "k|r|once", 9: "torn", 10: "k|q|third"})
    ingest.ingest_pipe_lines(inbox.stream, table).awaitTermination()
    expected = [("k", "q", "third", 10, 3), ("k", "r", "once", 8, 1)]
    assert_rows(ingest.pipe_cell_states(table), expected)
    maintenance.compact(table)
    assert_rows(ingest.pipe_cell_states(table), expected)
    assert table.rejects().count() == 1


def test_hourly_counts_include_late_data_across_compaction(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLD_AT_PARTS", 2)
    path = str(tmp_path / "counts")
    inbox.deliver_lines({0: log_line(), 1: log_line(253_402_300_799_999, list=[])})
    inbox.deliver_lines({2: log_line(EVENT_TIME_MS + 1, list=[{}, {}]), 3: "torn"})
    inbox.deliver_lines({4: log_line(-1)})
    drain_with_restarts(lambda: hourly_counts.count_hourly(inbox.stream, path))
    assert_rows(
        hourly_counts.read_hourly_counts(spark, path),
        [
            (datetime(2025, 3, 9, 2), "show", 2, 3, 13),
            (datetime(9999, 12, 31, 23), "show", 1, 0, 0),
            (datetime(1969, 12, 31, 23), "show", 1, 1, 5),
        ],
    )


def test_deduplicates_lines_across_restarts(spark, inbox, tmp_path):
    path = tmp_path / "distinct"
    line, padded_line = log_line(), f" {log_line()}"
    inbox.deliver_lines({0: line, 1: line, 2: "torn"})
    dedup.deduplicate_lines(
        inbox.stream, str(path), state_partitions=3
    ).awaitTermination()
    # Delete the checkpoint commit files so Spark replays the batch, as it would after a crash.
    for commit_file in (path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    inbox.deliver_lines({3: line, 4: padded_line})
    dedup.deduplicate_lines(
        inbox.stream, str(path), state_partitions=3
    ).awaitTermination()
    distinct_df = dedup.read_distinct_lines(spark, str(path))
    assert_rows(
        distinct_df,
        [(line, model.row_key(line), 0), (padded_line, model.row_key(line), 4)],
    )
    assert len(list(path.glob("checkpoint/state/0/[0-9]*"))) == 3


def make_event(
    event_id: int, event_type: str, offset_seconds: int, uid: str = "u"
) -> dict:
    event_time = datetime(2025, 3, 1, 23, 30) + timedelta(seconds=offset_seconds)
    fields = {"event_type": event_type, "time_text": event_time.isoformat()}
    return {"ad_event_id": event_id, "uid": uid, "creative": "c", **fields}


@pytest.mark.parametrize("fold_at_parts", [batches.FOLD_AT_PARTS, 2])
def test_late_impression_updates_click_match(
    spark, tmp_path, monkeypatch, fold_at_parts
):
    monkeypatch.setattr(batches, "FOLD_AT_PARTS", fold_at_parts)
    inbox = MicroBatchSource(spark, tmp_path / "inbox", AD_RECORD_SCHEMA)
    path = str(tmp_path / "matches")
    inbox.deliver(
        make_event(1, "click", 1900),
        make_event(2, "show", 100),
        make_event(3, "click", 9000),
    )
    inbox.deliver(
        make_event(4, "show", 7200),
        make_event(5, "click", 100, ""),
        make_event(6, "show", 100, ""),
    )
    inbox.deliver(
        make_event(7, "show", 1700),
        make_event(8, "click", 1699),
        make_event(3, "click", 9000),
    )
    drain_with_restarts(lambda: click_match.match_clicks(inbox.stream, path))
    assert_rows(
        click_match.read_matches(spark, path),
        [(1, 7, 200), (3, 4, 1800), (5, None, None), (8, 2, 1599)],
    )


def test_click_batch_does_not_read_or_compact_other_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FOLD_AT_PARTS", 1)
    inbox = MicroBatchSource(spark, tmp_path / "inbox", AD_RECORD_SCHEMA)
    path = tmp_path / "matches"
    inbox.deliver(make_event(1, "show", 0), make_event(2, "click", 5))
    click_match.match_clicks(inbox.stream, str(path)).awaitTermination()
    original_contents = {file: file.read_bytes() for file in path.rglob("*.parquet")}
    for file in original_contents:
        file.write_bytes(b"spoiled for the test")
    inbox.deliver(make_event(3, "show", 900_000), make_event(4, "click", 900_007))
    click_match.match_clicks(inbox.stream, str(path)).awaitTermination()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_rows(click_match.read_matches(spark, str(path)), [(2, 1, 5), (4, 3, 7)])
