"""Tests that task count scales with input while partition size stays bounded. All data is synthetic."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from itertools import chain

import pytest
from pyspark.sql import DataFrame

from logcells import storage
from logcells.operators import shares, versions
from logcells.plans import loads, tracked_loads
from logcells.queries import logs, parsing, sql
from logcells.reports import load_audit, log_quality
from logcells.sinks import bulk
from logcells.sinks.cell_table import CELLS
from logcells.sources import log_files
from logcells.sources.datasets import dataset_path, read_dataset
from tests import builders
from tests import plain_model as model
from tests.builders import log_line, write_logs
from tests.compare import assert_matches_sql, assert_rows

NUM_TASKS = 24


@pytest.fixture(params=["even rows", "a hot row"])
def lines(request, monkeypatch) -> list[str]:
    """Return lines for :data:`NUM_TASKS` tasks, with two per row key or a third on one hot key."""
    is_skewed = request.param == "a hot row"
    lines = [
        log_line(
            0 if is_skewed and i % 3 == 0 else i // 2,
            n=i % 5,
            list=[{"pos": 2}, {"pos": 1}],
        )
        for i in range(480)
    ]
    monkeypatch.setattr(
        shares, "LINE_BYTES_PER_TASK", len("".join(lines)) // NUM_TASKS + 1
    )
    return lines


@pytest.fixture
def lines_dir(spark, lines, tmp_path) -> str:
    """Write the lines as the ``json_log_lines`` dataset and return the data directory."""
    builders.make_lines_df(spark, lines).write.parquet(
        dataset_path(str(tmp_path), "json_log_lines")
    )
    return str(tmp_path)


@pytest.fixture
def large_dir(spark, odd_dir, monkeypatch) -> str:
    """Return the edge-case data directory, with per-task limits lowered to fill :data:`NUM_TASKS` tasks."""
    log_rows = read_dataset(spark, odd_dir, "json_log_lines").collect()
    total_size = sum(len(row.raw_line or "") for row in log_rows)
    cell_count = read_dataset(spark, odd_dir, "stored_cells").count()
    monkeypatch.setattr(shares, "LINE_BYTES_PER_TASK", total_size // (2 * NUM_TASKS))
    monkeypatch.setattr(shares, "CELLS_PER_TASK", cell_count // NUM_TASKS)
    return odd_dir


def get_distinct_cells(lines: list[str]) -> list[tuple[str, str, str]]:
    return sorted({cell[2:] for line in lines for cell in model.item_cells(line)})


def get_max_shuffle_partitions(key: str, df: DataFrame) -> int:
    """Return the plan's largest explicit hash partition count for ``key``, or 0 if there is none."""
    pattern = rf"hashpartitioning\({key}#\d+, (\d+)\), REPARTITION_BY_NUM"
    return max(map(int, re.findall(pattern, builders.explain_plan(df))), default=0)


def test_staging_sorts_in_bounded_partitions(spark, lines, tmp_path):
    log_dir = write_logs(tmp_path / "logs", {"a.log": lines})
    staged = loads.stage_json_logs(spark, log_dir, str(tmp_path / "staging"))
    cells_by_file = builders.read_cells_by_file(staged.path(CELLS))
    expected = get_distinct_cells(lines)
    assert list(chain(*cells_by_file)) == [
        tuple(map(str.encode, cell)) for cell in expected
    ]
    assert max(map(len, cells_by_file)) < 2 * len(expected) / NUM_TASKS


def test_publishing_sorts_in_bounded_partitions(spark, table, tmp_path, monkeypatch):
    file_count = 4 * spark.sparkContext.defaultParallelism
    cells = [(f"c{i:05}", "q", "v") for i in range(20 * file_count)]
    staged = bulk.stage(
        replace(builders.make_cell_load(spark, *cells), tasks=file_count), str(tmp_path)
    )
    monkeypatch.setattr(storage, "SPLIT_BYTES", staged.sizes[CELLS] // file_count)
    [cells_dir] = table.log.folders(CELLS, [bulk.publish(staged, table)])
    assert max(map(len, builders.read_cells_by_file(cells_dir))) <= 2 * 20
    assert_rows(table.versions().select("row_key", "qualifier", "cell_value"), cells)


def test_large_datasets_are_split_without_leaking_session_state(
    spark, tmp_path, monkeypatch
):
    file_count = 4 * spark.sparkContext.defaultParallelism
    source_df = builders.make_lines_df(spark, map(log_line, range(20 * file_count)))
    path = dataset_path(str(tmp_path), "json_log_lines")
    source_df.repartitionByRange(file_count, "line_id").write.parquet(path)
    monkeypatch.setattr(
        storage, "SPLIT_BYTES", storage.total_bytes(spark, path) // file_count
    )
    original_conf = spark.conf.getAll
    result_df = read_dataset(spark, str(tmp_path), "json_log_lines")
    assert result_df.rdd.getNumPartitions() >= file_count
    assert_rows(result_df, source_df)
    assert "EqualTo(line_id,7)" in builders.explain_plan(
        result_df.filter("line_id = 7")
    )
    assert result_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]


def test_load_merges_with_large_table_in_bounded_partitions(spark, table, monkeypatch):
    existing_cells = [
        (key, f"q{i % 3}", f"{i:03}") for key in ("k1", "guest") for i in range(90)
    ]
    bulk_cells = [(f"k{i}", "q0", str(i)) for i in range(100 * NUM_TASKS)]
    table.upsert(builders.make_cell_load(spark, *existing_cells))
    bulk.bulk_load(
        table,
        replace(
            builders.make_cell_load(spark, *bulk_cells), resolved=True, tasks=NUM_TASKS
        ),
    )
    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(shares, "CELLS_PER_TASK", 100)
    cells_df = table.cells()
    assert get_max_shuffle_partitions("row_key", cells_df) >= NUM_TASKS
    assert builders.values(cells_df) == {
        (key, qualifier): value for key, qualifier, value in existing_cells + bulk_cells
    }


def test_bulk_and_upsert_loads_are_read_in_bounded_splits(spark, table, monkeypatch):
    file_count = 4 * spark.sparkContext.defaultParallelism
    bulk_cells = [(f"c{i:05}", "q", "bulk") for i in range(20 * file_count)]
    commit = bulk.bulk_load(
        table, replace(builders.make_cell_load(spark, *bulk_cells), tasks=file_count)
    )
    table.upsert(builders.make_cell_load(spark, ("c00001", "q", "a later value")))
    monkeypatch.setattr(
        storage, "SPLIT_BYTES", commit.details["cell_bytes"] // file_count
    )
    assert max(table.versions().rdd.glom().map(len).collect()) <= 2 * 20
    expected = {(key, qualifier): value for key, qualifier, value in bulk_cells}
    assert builders.values(table.cells()) == {
        **expected,
        ("c00001", "q"): "a later value",
    }


def test_daily_loads_are_merged_in_bounded_partitions(
    table, lines, tmp_path, monkeypatch
):
    log_dir = write_logs(tmp_path / "logs", {"1.log": lines, "2.log": lines[:9]})
    for day in (1, 2):
        os.utime(f"{log_dir}/{day}.log", (0, day * 86_400 - 60))
    day1_cells = model.latest_cells(lines)
    day2_cells = model.latest_cells(lines[:9])
    monkeypatch.setattr(shares, "CELLS_PER_TASK", len(day1_cells) // NUM_TASKS)
    tracked_loads.load_new_json_logs(log_dir, table)
    cells_df = tracked_loads.cells_with_load_day(table)
    assert get_max_shuffle_partitions("row_key", cells_df) >= NUM_TASKS
    load_counts = {cell: 2 if cell in day2_cells else 1 for cell in day1_cells}
    assert_rows(
        cells_df,
        [
            (*cell, value, date(1970, 1, load_counts[cell]), load_counts[cell])
            for cell, value in (day1_cells | day2_cells).items()
        ],
    )


def test_daily_loads_are_parsed_in_bounded_splits(spark, table, tmp_path, monkeypatch):
    split_count = 4 * spark.sparkContext.defaultParallelism
    valid_lines = [log_line(i) for i in range(10 * split_count)]
    # Interleave malformed lines: the quarantine records which block each was read from.
    lines = [text for line in valid_lines for text in (line, "{")]
    log_dir = write_logs(tmp_path / "logs", {"a.log": lines})
    file_size = os.path.getsize(f"{log_dir}/a.log")
    monkeypatch.setattr(log_files, "TEXT_SPLIT_BYTES", file_size // split_count)
    tracked_loads.load_new_json_logs(log_dir, table)
    rejects_per_block = Counter(reject.block for reject in table.rejects().collect())
    assert max(rejects_per_block.values()) <= 11
    assert rejects_per_block.total() == len(valid_lines)
    assert builders.values(table.cells()) == model.latest_cells(valid_lines)


def test_latest_cells_add_extra_shuffle_only_for_hot_keys(spark, lines, lines_dir):
    cells_df = parsing.log_latest_cells(spark, lines_dir)
    has_hot_key = model.row_key(lines[3]) == model.row_key(lines[0])
    assert get_max_shuffle_partitions("row_key", cells_df) >= NUM_TASKS
    assert ("ENSURE_REQUIREMENTS" in builders.explain_plan(cells_df)) == has_hot_key
    assert builders.values(cells_df) == model.latest_cells(lines)


def test_host_forecast_resolves_cells_in_bounded_partitions(spark, large_dir):
    forecast_df = logs.host_load_forecast(spark, large_dir)
    assert get_max_shuffle_partitions("row_key", forecast_df) >= NUM_TASKS
    assert_matches_sql(
        forecast_df, sql.build_statement("host_load_forecast"), large_dir
    )


def test_written_rows_are_aggregated_in_bounded_partitions(
    spark, table, lines, tmp_path, monkeypatch
):
    stored_key = model.row_key(lines[0])
    latest_cells = model.latest_cells(lines)
    table.upsert(
        builders.make_cell_load(spark, (stored_key, "kept", "v"), ("other", "q", "v"))
    )
    log_dir = write_logs(tmp_path / "logs", {"a.log": lines})
    commit = loads.load(table, loads.LoadRequest("json", "upsert", log_dir))
    monkeypatch.setattr(shares, "CELLS_PER_TASK", len(latest_cells) // NUM_TASKS)
    written_df = load_audit.written_rows(table, commit)
    assert get_max_shuffle_partitions("row_key", written_df) >= NUM_TASKS
    cells_by_key = defaultdict(dict, {stored_key: {"kept": "v"}})
    for (key, qualifier), value in latest_cells.items():
        cells_by_key[key][qualifier] = value
    line_counts = Counter(map(model.row_key, lines))
    assert_rows(
        written_df,
        [
            (key, cells_by_key[key], 2 * line_counts[key], key == stored_key)
            for key in line_counts
        ],
    )


@pytest.mark.parametrize(
    "query", [parsing.log_cumulative_cells, logs.overwritten_value_report]
)
def test_distinct_values_are_counted_in_bounded_partitions(spark, large_dir, query):
    result_df = query(spark, large_dir)
    assert get_max_shuffle_partitions("row_key", result_df) >= NUM_TASKS
    assert_matches_sql(result_df, sql.build_statement(query.__name__), large_dir)


def test_cells_are_numbered_in_bounded_partitions(spark, lines, monkeypatch):
    pipe_lines = ["a|q|v", "a|q|v", f"{model.row_key(lines[0])}|uid|u1"]
    cells = sorted(
        {
            *get_distinct_cells(lines),
            *(tuple(line.split("|")[:3]) for line in pipe_lines),
        }
    )
    monkeypatch.setattr(shares, "CELLS_PER_TASK", len(cells) // NUM_TASKS)
    positions_df = log_quality.sorted_cell_positions(
        builders.make_lines_df(spark, lines), builders.make_lines_df(spark, pipe_lines)
    )
    assert get_max_shuffle_partitions("slice_no", positions_df) >= NUM_TASKS
    row_numbers = {
        key: i for i, key in enumerate(sorted({cell[0] for cell in cells}), 1)
    }
    assert_rows(
        positions_df,
        [(i, row_numbers[cell[0]], *cell) for i, cell in enumerate(cells, 1)],
    )


def test_change_preview_compares_cells_in_bounded_partitions(spark, large_dir):
    preview_df = logs.load_change_preview(spark, large_dir)
    assert get_max_shuffle_partitions("row_key", preview_df) >= NUM_TASKS
    assert "Join" not in builders.explain_plan(preview_df)
    assert_matches_sql(
        preview_df, sql.build_statement("load_change_preview"), large_dir
    )


def test_salts_are_counted_in_bounded_partitions(spark, large_dir):
    balance_df = logs.salt_balance(spark, large_dir)
    assert get_max_shuffle_partitions("row_key", balance_df) >= NUM_TASKS
    assert_matches_sql(balance_df, sql.build_statement("salt_balance"), large_dir)
