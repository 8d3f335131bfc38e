"""Tests for the load jobs using files on disk. The malformed lines are synthetic."""

from __future__ import annotations

import logging
import os
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from logcells.errors import MalformedInputError
from logcells.plans import loads, tracked_loads
from logcells.plans.feeds import LoadOptions
from logcells.plans.loads import LoadRequest
from logcells.reports import load_audit
from logcells.schema import AD_RECORD_SCHEMA
from logcells.session import changed_settings
from logcells.sources.literals import literal_records
from tests import plain_model as model
from tests.builders import (
    Killed,
    make_cell_load,
    killed_at_commit,
    log_line,
    values,
    write_logs,
)
from tests.compare import assert_rows

TWO_ITEM_LINE = log_line(time="own", list=[{"pos": 9, "first": 1}, {"pos": 2}])
JSON_LINES = [
    TWO_ITEM_LINE,
    TWO_ITEM_LINE,
    log_line(uid="u2"),
    log_line(type=""),
    '{"torn',
]
KEY = model.row_key(TWO_ITEM_LINE)


@pytest.fixture
def json_folder(tmp_path) -> str:
    files = {
        "a/1.log": JSON_LINES[:1],
        "a/b/2.log": JSON_LINES[1:],
        "backlog": [log_line(uid="x")],
    }
    return write_logs(tmp_path / "json", files)


@pytest.mark.parametrize("style", loads.WRITERS_BY_STYLE)
def test_json_load_is_atomic_and_rerunnable_in_both_styles(table, json_folder, style):
    request = LoadRequest("json", style, json_folder)
    with killed_at_commit(), pytest.raises(Killed):
        loads.load(table, request)
    assert table.versions().count() == table.rejects().count() == 0

    loads.load(table, request)
    assert_rows(
        table.rejects().select("file_path", "reason", "content"),
        [("a/b/2.log", "no_type", JSON_LINES[3]), ("a/b/2.log", "malformed", '{"torn')],
    )
    rerun_commit = loads.load(table, request)
    assert values(table.cells()) == model.latest_cells(JSON_LINES)
    written_df = load_audit.written_rows(table, rerun_commit).select(
        "write_count", "existed"
    )
    assert_rows(written_df, [(4, True), (1, True)])


def test_staging_keeps_all_distinct_values_and_publishes_latest(
    spark, table, json_folder, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "logcells"):
        staged = loads.stage_json_logs(spark, json_folder, str(tmp_path / "staging"))
    assert "found 2 files" in caplog.text
    distinct_cells = {
        cell[2:] for line in JSON_LINES for cell in model.item_cells(line)
    }
    assert_rows(staged.cells().drop("col_family"), distinct_cells)
    loads.publish_staged(staged.folder, table)
    assert values(table.cells()) == model.latest_cells(JSON_LINES)
    assert_rows(table.rejects(), staged.rejects())


def test_cumulative_staging_repeats_earlier_items(spark, tmp_path):
    folder = write_logs(tmp_path / "json", {"1.log": [TWO_ITEM_LINE]})
    staged = loads.stage_json_logs(
        spark, folder, str(tmp_path / "staging"), cumulative=True
    )
    counts = Counter(
        (row.qualifier, row.cell_value) for row in staged.cells().collect()
    )
    assert [counts["list_pos", "9"], counts["list_pos", "2"], counts["uid", "u1"]] == [
        2,
        1,
        3,
    ]


def test_on_malformed_option_fails_load_or_drops_lines(table, json_folder, tmp_path):
    with pytest.raises(MalformedInputError, match="a/b/2.log"):
        loads.load(
            table, LoadRequest("json", "bulk", json_folder, options=LoadOptions("fail"))
        )
    assert not table.log.unused_folders()
    loads.load(
        table, LoadRequest("json", "upsert", json_folder, options=LoadOptions("drop"))
    )
    assert table.rejects().count() == 0

    well_formed_dir = write_logs(tmp_path / "sound", {"1.log": JSON_LINES[:-1]})
    loads.load(
        table,
        LoadRequest("json", "upsert", well_formed_dir, options=LoadOptions("fail")),
    )
    assert_rows(table.rejects().select("reason"), [("no_type",)])


def test_pipe_upsert_keeps_last_value_by_file_path_then_line(table, tmp_path):
    files = {
        "a b.log": ["k|q|9"],
        "a!log": ["k|q|8", "k|q|1", "k|q|"],
        "z.txt": ["k|q|no"],
    }
    folder = write_logs(tmp_path / "pipe", files)
    with pytest.raises(ValueError, match="hdfs:///"):
        loads.upsert_pipe_logs(folder, table)
    with pytest.raises(FileNotFoundError):
        loads.upsert_pipe_logs(f"file:{folder}/missing", table)
    loads.upsert_pipe_logs(f"file://{folder}", table)
    assert values(table.cells()) == {("k", "q"): "1"}
    assert_rows(table.rejects(), [("pipe", "a!log", None, "too_few_fields", "k|q|", 0)])


def test_restart_resumes_from_first_uncommitted_load(
    spark, table, json_folder, tmp_path
):
    records = [
        ("abc", ("ext", "type", "login")),
        ("ccc", ("ext", "n", 7)),
        ("ccc", ("ext", "on", True)),
        ("x", ("other", "q", 1)),
    ]
    pipe_folder = write_logs(tmp_path / "pipe", {"log": ["abc|type|zzz", "abc|town|x"]})
    requests = [
        LoadRequest("json", "bulk", json_folder, "json"),
        LoadRequest("pipe", "upsert", pipe_folder, "pipe"),
        LoadRequest("records", "bulk", literal_records(spark, records), "records"),
    ]
    with killed_at_commit(2), pytest.raises(Killed):
        loads.load_in_order(table, requests)
    loads.load_in_order(table, requests)

    assert [commit.name for commit in table.log.commits()] == [
        "json",
        "pipe",
        "records",
    ]
    assert_rows(
        load_audit.last_writers(table).filter("written_by <> 'json'"),
        [
            ("abc", "type", "login", "records"),
            ("abc", "town", "x", "pipe"),
            ("ccc", "n", "7", "records"),
            ("ccc", "on", "true", "records"),
        ],
    )
    assert_rows(table.rejects().groupBy("feed").count(), [("json", 2), ("records", 1)])


def test_backfill_writes_only_device_values(table, tmp_path):
    line = log_line(data={"device": {"net": "4g", "os": "x"}}, list=[{"net": "wifi"}])
    folder = write_logs(tmp_path / "json", {"1.log": [line, "torn"]})
    loads.load(table, LoadRequest("json", "bulk", folder))
    backfill_commit = loads.backfill_device_values(folder, table)
    assert values(table.cells()) == model.latest_cells([line], device_values="device")
    assert (table.versions_in([backfill_commit]).count(), table.rejects().count()) == (
        2,
        1,
    )


def test_backfill_clears_stale_values_and_skips_ext_cells_with_device_prefix(
    spark, table, tmp_path
):
    line = log_line(
        data={"device": {"net": " "}}, device_id="sent", list=[{"net": "wifi"}]
    )
    folder = write_logs(tmp_path / "json", {"1.log": [line]})
    loads.load(table, LoadRequest("json", "upsert", folder))
    table.upsert(make_cell_load(spark, (KEY, "device_id", "corrected")))
    loads.backfill_device_values(folder, table)
    device_cells = values(table.cells().filter("qualifier LIKE 'device%'"))
    assert device_cells == {(KEY, "device_id"): "corrected", (KEY, "device_net"): ""}


def test_rejected_ad_records_are_quarantined(spark, table):
    valid_record = {
        "uid": "u",
        "event_type": "show",
        "time_text": "2025-03-01T00:00:00",
    }
    overrides = [
        {},
        {"time_text": "2025-02-30T00:00:00"},
        {"uid": " "},
        {"event_type": None},
    ]
    rows = [
        {"ad_event_id": i, **valid_record, **override}
        for i, override in enumerate(overrides)
    ]
    records_df = spark.createDataFrame(rows, AD_RECORD_SCHEMA)
    loads.load(table, LoadRequest("ad_records", "upsert", records_df))
    reasons_df = table.rejects().select("input_id", "reason")
    assert_rows(reasons_df, [(1, "no_time"), (2, "no_identity"), (3, "no_type")])
    assert table.cells().count() == 3


def test_invalid_requests_and_schemas_are_rejected(spark, table):
    with pytest.raises(ValueError, match="unknown source kind"):
        LoadRequest("xml", "bulk", "/logs")
    with pytest.raises(ValueError, match="unknown load style"):
        LoadRequest("json", "merge", "/logs")
    with pytest.raises(ValueError, match="on_malformed"):
        LoadOptions(on_malformed="ignore")
    with pytest.raises(ValueError, match="own name"):
        loads.load_in_order(table, [LoadRequest("json", "bulk", "/logs")])
    invalid_schema = "record_id bigint, row_key int, cell struct<qualifier: string>"
    invalid_df = spark.createDataFrame([], invalid_schema)
    with pytest.raises(
        ValueError, match="row_key must be string.*cell.cell_value .* missing"
    ):
        loads.load(table, LoadRequest("records", "upsert", invalid_df))
    with pytest.raises(ValueError, match="flow_owner"):
        loads.load(table, LoadRequest("ad_records", "bulk", invalid_df))


def test_daily_loads_ingest_each_file_exactly_once_despite_crash(table, tmp_path):
    root = tmp_path / "json"

    def write_log_on_day(name: str, day: int, lines: list[str]) -> None:
        write_logs(root, {name: lines})
        mtime = datetime(2025, 3, day, 0, 30, tzinfo=timezone.utc).timestamp()
        os.utime(root / name, (mtime, mtime))

    def run_incremental_load(**options) -> list[str]:
        commits = tracked_loads.load_new_json_logs(str(root), table, **options)
        return [commit.details["load_day"] for commit in commits]

    write_log_on_day("z.log", 8, [TWO_ITEM_LINE, "torn"])
    write_log_on_day("y.log", 9, [log_line(list=[{"pos": 5}])])
    write_log_on_day("x.log", 10, ["torn too"])
    assert run_incremental_load(through=date(2025, 3, 8)) == ["2025-03-08"]
    with killed_at_commit(2), pytest.raises(Killed):
        run_incremental_load()
    write_log_on_day("z.log", 8, ["never read again"])
    write_log_on_day("w.log", 11, [log_line(list=[{"pos": 1}])])
    assert run_incremental_load() == ["2025-03-10", "2025-03-11"]
    assert run_incremental_load() == []

    assert_rows(
        tracked_loads.cells_with_load_day(table).filter("qualifier LIKE 'list%'"),
        [
            (KEY, "list_pos", "1", date(2025, 3, 11), 3),
            (KEY, "list_first", "1", date(2025, 3, 8), 1),
        ],
    )
    assert_rows(table.rejects().select("content"), [("torn",), ("torn too",)])


def test_strict_load_rejects_file_until_invalid_lines_are_fixed(spark, table, tmp_path):
    valid_lines = [f"k{i}|q|a" for i in range(300)]
    files = {
        "a.log": [*valid_lines[:200], "", *valid_lines[200:], "|q|v"],
        "b.log": ["k1|q|z", "k1|q|b"],
        "c.log": [],
    }
    folder = write_logs(tmp_path / "pipe", files)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        with killed_at_commit(2), pytest.raises(Killed):
            tracked_loads.load_pipe_logs_strictly(folder, table, files_per_commit=1)
    assert (
        len(tracked_loads.load_pipe_logs_strictly(folder, table, files_per_commit=1))
        == 1
    )
    assert_rows(
        tracked_loads.strict_load_report(table),
        [("a.log", "refused", 302, 2, 201, 0), ("b.log", "loaded", 2, 0, None, 1)],
    )

    write_logs(tmp_path / "pipe", {"a.log": valid_lines, "b.log": ["never read again"]})
    tracked_loads.load_pipe_logs_strictly(folder, table)
    assert_rows(
        tracked_loads.strict_load_report(table),
        [("a.log", "loaded", 300, 0, None, 299), ("b.log", "loaded", 2, 0, None, 1)],
    )
    assert values(table.cells())["k1", "q"] == "b"
    assert tracked_loads.load_pipe_logs_strictly(folder, table) == []


def test_unrelated_load_between_strict_loads_preserves_file_precedence(
    spark, table, tmp_path
):
    folder = write_logs(tmp_path / "pipe", {"z.log": ["k|q|z"]})
    tracked_loads.load_pipe_logs_strictly(folder, table)
    table.upsert(make_cell_load(spark, ("other", "q", "v")))
    write_logs(tmp_path / "pipe", {"_a.log": ["k|q|a", "k|r|a"]})
    tracked_loads.load_pipe_logs_strictly(folder, table)
    assert values(table.cells()) == {
        ("k", "q"): "z",
        ("k", "r"): "a",
        ("other", "q"): "v",
    }
