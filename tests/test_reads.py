"""Tests for table reads: merge-on-read, predicate pushdown and partition pruning."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest

from logcells.operators import scans, versions
from logcells.operators.regions import compute_balanced_split_points
from logcells.plans import id_index, maintenance
from logcells.reports import load_audit
from logcells.sinks.bulk import bulk_load
from logcells.sinks.cell_table import CellTable, Load
from tests import plain_model as model
from tests.builders import make_cell_load, explain_plan, values
from tests.compare import assert_rows

NOON = datetime(2025, 3, 9, 12)


@pytest.fixture
def base(spark, table) -> dict[tuple[str, str], str]:
    """Write a resolved load that makes up most of the table and return its cells."""
    rng = random.Random(2)
    cells = {(f"k{i // 3}", f"q{i % 3}"): rng.randbytes(50).hex() for i in range(900)}
    cells_df = make_cell_load(
        spark, *((*cell, value) for cell, value in cells.items())
    ).cells
    bulk_load(table, Load(cells_df, resolved=True))
    return cells


def test_single_resolved_load_is_read_without_shuffle(table, base):
    assert values(table.cells()) == base
    assert "Exchange" not in explain_plan(table.cells())


@pytest.mark.parametrize("most_keys, is_broadcast", [(3, True), (2, False)])
def test_later_loads_are_merged_by_broadcast_only_within_key_limit(
    spark, table, base, monkeypatch, most_keys, is_broadcast
):
    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", most_keys)
    table.upsert(make_cell_load(spark, ("k1", "q0", "z"), ("new", "q0", "x")))
    table.upsert(make_cell_load(spark, ("k1", "q0", "")))
    assert values(table.cells()) == {**base, ("k1", "q0"): "", ("new", "q0"): "x"}
    assert ("BroadcastExchange" in explain_plan(table.cells())) == is_broadcast


def test_written_rows_returns_full_rows_for_small_load(spark, table, base):
    commit = table.upsert(make_cell_load(spark, ("k1", "q0", "z"), ("new", "q0", "x")))
    merged_row = {"q0": "z", "q1": base["k1", "q1"], "q2": base["k1", "q2"]}
    expected = [("k1", merged_row, 1, True), ("new", {"q0": "x"}, 1, False)]
    assert_rows(load_audit.written_rows(table, commit), expected)


@pytest.mark.parametrize("most_keys", [0, 100])
def test_get_rows_looks_up_by_row_key(spark, table, monkeypatch, most_keys):
    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", most_keys)
    table.upsert(make_cell_load(spark, ("a", "q", "1"), ("a", "", ""), ("b", "q", "2")))
    keys_df = spark.createDataFrame([("a",), ("a",), ("A",), (None,)], "row_key string")
    result_df = scans.get_rows(keys_df, table.versions()).drop("last_written_at")
    assert_rows(result_df, [("a", {"q": "1", "": ""}, 2), ("A", None, 0)])
    plan = explain_plan(scans.get_rows(keys_df, table.versions()))
    assert plan.rindex("Join type: LeftSemi") < plan.index("collect_list")


def test_key_range_scan_pushes_down_filters(table, base):
    result_df = scans.key_range_scan(table.versions(), "k10", "k11")
    assert values(result_df) == {
        cell: value for cell, value in base.items() if "k10" <= cell[0] < "k11"
    }
    assert "GreaterThanOrEqual(row_key,k10), LessThan(row_key,k11)" in explain_plan(
        result_df
    )


def test_key_range_read_prunes_region_partitions(spark, table):
    bulk_load(
        table,
        make_cell_load(spark, *((key, "q", "") for key in ("1", "4", "5", "b", "z"))),
    )
    table.set_split_points(["0"])
    table.upsert(make_cell_load(spark, ("6", "q", ""), ("c", "q", "")))
    result_df = table.versions_between("4", "b")
    assert sorted(row.row_key for row in result_df.collect()) == ["4", "5", "6"]
    assert set(re.findall(r"region=\d+", " ".join(result_df.inputFiles()))) == {
        "region=1"
    }


def test_time_range_scan_pushes_down_filters_and_includes_upserts(spark, table):
    row_keys = [
        model.salted_key(f"u{i}", NOON + timedelta(minutes=20 * i)) for i in range(12)
    ]
    bulk_load(
        table,
        make_cell_load(spark, *((key, "sorted", "") for key in [*row_keys, "guest"])),
    )
    table.upsert(make_cell_load(spark, *((key, "upserted", "") for key in row_keys)))
    start = NOON + timedelta(minutes=80)
    end = NOON + timedelta(minutes=160)
    result_df = scans.time_range_scan(table.versions(), start, end)
    expected = [
        (key, qualifier)
        for key in row_keys[4:8]
        for qualifier in ("sorted", "upserted")
    ]
    assert_rows(result_df.select("row_key", "qualifier"), expected)
    assert "GreaterThanOrEqual(key_hour,2025-03-09 13)" in explain_plan(result_df)
    assert "LessThan(row_key,ff|2025-03-09 14;)" in explain_plan(result_df)
    assert table.versions().filter("key_hour IS NULL").isEmpty()


def test_resplit_balances_regions_without_splitting_key_prefix(spark, table):
    row_keys = [*(f"aa{i}" for i in range(6)), "ab0", "b00", "c00", "d00", "甲", "申"]
    table.upsert(make_cell_load(spark, *((key, "q", "v") for key in row_keys)))
    report_df = maintenance.resplit(table, 6).select("start_key", "row_count")
    assert_rows(report_df, [("", 6), ("ab", 2), ("c0", 2), ("甀", 2)])
    assert CellTable(spark, table.path).split_points == ("ab", "c0", "甀")


def test_split_point_can_fall_within_multibyte_character(spark):
    row_keys = [chr(0x5000 + 64 * i + 7) for i in range(256)]
    cells_df = make_cell_load(spark, *((key, "q", "v") for key in row_keys)).cells
    assert compute_balanced_split_points(cells_df, 64) == tuple(
        chr(0x5000 + 256 * i) for i in range(1, 64)
    )


def test_index_maps_current_ids_to_event_keys(spark, table, tmp_path):
    key1, key2, key3 = (model.salted_key(str(i), NOON) for i in range(3))
    id_cells = [
        (key1, "uid", "x"),
        (key1, "uid2", "x"),
        (key2, "tid", "x"),
        ("guest", "uid", "x"),
    ]
    table.upsert(make_cell_load(spark, *id_cells, (key3, "uid", "x")))
    table.upsert(make_cell_load(spark, (key3, "uid", "é")))
    index = CellTable.create(spark, str(tmp_path / "index"))
    id_index.build_index(table.versions(), index)
    assert_rows(id_index.look_up_event_keys(index, "uid", "x"), [(key1,)])
    assert_rows(id_index.look_up_event_keys(index, "tid2", "x"), [(key2,)])
    assert_rows(id_index.look_up_event_keys(index, "uid", "é"), [(key3,)])

    table.upsert(make_cell_load(spark, (key3, "uid", "y")))
    id_index.build_index(table.versions(), index)
    assert_rows(id_index.look_up_event_keys(index, "uid", "é"), [])
