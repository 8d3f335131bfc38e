"""Tests for staging and publishing sorted bulk load files."""

from __future__ import annotations

import random
from bisect import bisect_right
from itertools import chain
from pathlib import Path

import pytest

from logcells.errors import IncompleteStagingError
from logcells.plans.loads import publish_staged
from logcells.session import changed_settings
from logcells.sinks import bulk
from logcells.sinks.cell_table import CELLS
from tests.builders import Killed, make_cell_load, read_cells_by_file, killed_at_commit
from tests.compare import assert_rows

_TEXTS = ["0", "4", "a", "a b", "a!", "b", "jz", "k", "ｒ", "🌱"]
CELL_ROWS = [
    (key, qualifier, value) for key in _TEXTS for qualifier in _TEXTS for value in "xy"
]

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def load(spark):
    return make_cell_load(spark, *random.Random(1).sample(CELL_ROWS, len(CELL_ROWS)))


def assert_globally_sorted(cells_by_file):
    cells = list(chain(*cells_by_file))
    assert cells == sorted(cells)


def assert_published_within_regions(table):
    split_points = [point.encode() for point in table.split_points]
    for folder in table.log.folders(CELLS, table.log.live(CELLS)):
        for cells in read_cells_by_file(folder):
            assert cells == sorted(cells)
            assert bisect_right(split_points, cells[0][0]) == bisect_right(
                split_points, cells[-1][0]
            )
    assert_rows(
        table.versions().select("row_key", "qualifier", "cell_value"), CELL_ROWS
    )


def test_staged_files_are_in_byte_order_and_do_not_overlap(spark, load, tmp_path):
    with changed_settings(spark, NO_COALESCE_CONF):
        staged = bulk.stage(load, str(tmp_path))
    cells_by_file = read_cells_by_file(staged.path(CELLS))
    assert len(cells_by_file) > 4
    assert_globally_sorted(cells_by_file)
    assert bulk.stage(load, str(tmp_path)).folder != staged.folder


def test_staged_cells_are_invisible_until_published_in_place(table, load):
    staged = bulk.stage_for_table(table, load)
    assert table.versions().count() == 0
    commit = bulk.publish(staged, table)
    assert table.log.folders(CELLS, [commit]) == [staged.path(CELLS)]
    assert_published_within_regions(table)


def test_wide_row_is_split_across_tasks(spark, table):
    skewed_load = make_cell_load(spark, *(("guest", f"q{i}", "v") for i in range(400)))
    with changed_settings(spark, NO_COALESCE_CONF):
        cells_by_file = read_cells_by_file(
            bulk.stage_for_table(table, skewed_load).path(CELLS)
        )
    assert max(map(len, cells_by_file)) < 100
    assert_globally_sorted(cells_by_file)


def test_publish_repartitions_files_if_regions_changed_since_staging(table, load):
    staged = bulk.stage_for_table(table, load)
    table.set_split_points(["a!", "🌱"])
    bulk.publish(staged, table)
    assert_published_within_regions(table)


def test_publish_resumes_after_crashes_and_is_idempotent(spark, table, load, tmp_path):
    with changed_settings(spark, NO_COALESCE_CONF):
        staging_dir = bulk.stage(load, str(tmp_path / "staging")).folder
    progress = []
    options = {
        "files_per_step": 3,
        "on_step": lambda done, total: progress.append((done, total)),
    }
    for failing_commit in (2, 3):
        with killed_at_commit(failing_commit), pytest.raises(Killed):
            publish_staged(staging_dir, table, **options)
        assert table.versions().count() == 0
    commit = publish_staged(staging_dir, table, **options)
    assert publish_staged(staging_dir, table, name="again") == commit
    assert progress == [(1, 3), (2, 3), (3, 3)]
    assert_published_within_regions(table)


@pytest.mark.parametrize("lost", ["_staged.json", "cells/*.parquet"])
def test_publish_rejects_incomplete_staging_dir(table, load, tmp_path, lost):
    staging_dir = bulk.stage(load, str(tmp_path / "staging")).folder
    next(Path(staging_dir.removeprefix("file:")).glob(lost)).unlink()
    with pytest.raises(IncompleteStagingError):
        publish_staged(staging_dir, table)


def test_empty_load_can_be_staged_and_published(spark, table, tmp_path):
    bulk.bulk_load(table, make_cell_load(spark))
    publish_staged(
        bulk.stage(make_cell_load(spark), str(tmp_path / "staging")).folder, table
    )
    assert table.versions().count() == 0
