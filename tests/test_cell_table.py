"""Tests for cell table loads and rewrites, including concurrency and crash recovery."""

from __future__ import annotations

import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logcells.errors import ConcurrentRewriteError
from logcells.plans import maintenance
from logcells.schema import VERSION_SCHEMA
from logcells.sinks.cell_table import CELLS, CellTable, Load
from tests.builders import (
    Killed,
    make_cell_load,
    read_cells_by_file,
    killed_at_commit,
    explain_plan,
    values,
)
from tests.compare import assert_rows


def test_new_table_is_empty_readable_and_presplit_by_salt(spark, tmp_path):
    CellTable.create(spark, str(tmp_path))
    table = CellTable(spark, str(tmp_path))
    assert table.cells().count() == table.rejects().count() == 0
    assert table.split_points[:2] + table.split_points[-1:] == ("00", "01", "ff")
    with pytest.raises(FileExistsError):
        CellTable.create(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        CellTable(spark, str(tmp_path / "missing"))


def test_upsert_supersedes_stored_versions_and_is_idempotent_by_name(
    spark, table, tmp_path
):
    stored_versions = [
        ("k", "ext", "q", "z", datetime(2999, 1, 1)),
        ("k", "ext", "r", "", datetime(2025, 1, 1)),
    ]
    spark.createDataFrame(stored_versions, VERSION_SCHEMA).write.parquet(
        str(tmp_path / "old")
    )
    table.adopt(str(tmp_path / "old"), "old")
    first_commit = table.upsert(make_cell_load(spark, ("k", "q", "a")), "daily")
    assert table.upsert(make_cell_load(spark, ("k", "q", "b")), "daily") == first_commit
    assert values(table.cells()) == {("k", "q"): "a", ("k", "r"): ""}

    maintenance.sort_into_regions(table)
    assert values(table.cells()) == {("k", "q"): "a", ("k", "r"): ""}
    assert table.versions().count() == 3


def test_multipart_load_shares_precedence_until_another_load_commits(spark, table):
    def upsert_and_read(value: str, part_of: str | None) -> str:
        table.upsert(make_cell_load(spark, ("k", "q", value)), part_of=part_of)
        return table.cells().first().cell_value

    high_seq_df = make_cell_load(spark, ("k", "q", "best")).cells.withColumn(
        "seq", F.lit(2**62)
    )
    table.upsert(Load(high_seq_df), part_of="stream")
    assert upsert_and_read("late", "stream") == "best"
    assert upsert_and_read("correction", None) == "correction"
    assert upsert_and_read("after", "stream") == "after"


@pytest.mark.parametrize(
    "rewrite", [None, maintenance.compact, maintenance.sort_into_regions]
)
def test_interleaved_writers_overwrite_each_other_but_respect_own_seq(
    spark, table, rewrite
):
    rng, expected = random.Random(3), {}
    for step, writer in enumerate(["a", "b", "a", None, "b", "b", "a"]):
        rows = [
            (f"k{i}", "q", str(step), rng.randrange(10**9))
            for i in rng.sample(range(200), 80)
        ]
        cells_df = spark.createDataFrame(
            rows, "row_key string, qualifier string, cell_value string, seq long"
        )
        table.upsert(Load(cells_df.coalesce(1)), part_of=writer)
        for row_key, _, value, seq in rows:
            current = expected.get(row_key)
            if not current or current[0] != writer or current[1] < seq:
                expected[row_key] = writer, seq, value
        if rewrite and step == 4:
            rewrite(table)
    assert values(table.cells()) == {
        (key, "q"): current[2] for key, current in expected.items()
    }


def test_table_can_be_copied_to_another_path(spark, table, tmp_path):
    table.upsert(make_cell_load(spark, ("k", "q", "v")))
    copy = CellTable(
        spark, str(shutil.copytree(tmp_path / "table", tmp_path / "a [copy]"))
    )
    assert values(copy.cells()) == {("k", "q"): "v"}
    assert all("copy" in path for path in copy.versions().inputFiles())


def test_compaction_preserves_values_and_is_crash_safe_and_idempotent(spark, table):
    table.upsert(make_cell_load(spark, ("z", "q", "old"), ("a", "q", "only")))
    table.upsert(make_cell_load(spark, ("z", "q", "")))
    expected = {("z", "q"): "", ("a", "q"): "only"}
    with killed_at_commit(), pytest.raises(Killed):
        maintenance.compact(table)
    assert table.versions().count() == 3

    dropped_df = maintenance.compact(table).select("row_key", "dropped_versions")
    assert_rows(dropped_df, [("z", 1), ("a", 0)])
    assert values(table.versions()) == expected
    assert len(table.log.unused_folders()) == 3
    assert_rows(maintenance.compact(table).select("dropped_versions"), [(0,), (0,)])

    [folder] = table.log.folders(CELLS, table.log.live(CELLS))
    assert read_cells_by_file(folder) == [[(b"a", b"q", b"only")], [(b"z", b"q", b"")]]
    for path in Path(folder.removeprefix("file:")).rglob("*.parquet"):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


def test_rewrite_preserves_concurrent_load(spark, table):
    def run_concurrent_upsert(versions_df):
        CellTable(spark, table.path).upsert(make_cell_load(spark, ("k", "q", "a")))
        return versions_df

    table.upsert(make_cell_load(spark, ("k", "q", "b"), ("k", "r", "b")))
    table.rewrite("sort", run_concurrent_upsert)
    assert values(table.cells()) == {("k", "q"): "a", ("k", "r"): "b"}


def test_rewrite_fails_if_concurrent_rewrite_commits_first(spark, table):
    def run_concurrent_compaction(versions_df):
        maintenance.compact(CellTable(spark, table.path))
        return versions_df

    table.upsert(make_cell_load(spark, ("k", "q", "v")))
    with pytest.raises(ConcurrentRewriteError):
        table.rewrite("sort", run_concurrent_compaction)
    assert table.versions().count() == 1


def test_restore_rolls_back_bad_load(spark, table):
    good_commit = table.upsert(
        make_cell_load(spark, ("k", "q", "good"), ("k", "same", "x"))
    )
    table.upsert(
        make_cell_load(
            spark, ("k", "q", "bad"), ("k", "new", "bad"), ("k", "same", "x")
        )
    )
    diff_df = maintenance.restore(
        table, datetime.fromisoformat(good_commit.committed_at)
    )
    assert_rows(
        diff_df,
        [("k", "q", "revert", "bad", "good"), ("k", "new", "delete", "bad", None)],
    )
    assert values(table.versions()) == {("k", "q"): "good", ("k", "same"): "x"}


def test_purge_is_idempotent(spark, table):
    old = "0a|2025-03-03 23:59:59:999|000000"
    new = "0a|2025-03-04 00:00:00:000|000000"
    cells = [(old, "a", ""), (old, "b", ""), (new, "a", ""), ("guest", "a", "")]
    table.upsert(make_cell_load(spark, *cells))
    cutoff = datetime(2025, 3, 4)
    assert_rows(
        maintenance.purge_expired_rows(table, cutoff),
        [("0a", 1, 1, 2, 1), ("unsalted", 0, 1, 0, 1)],
    )
    assert_rows(
        maintenance.purge_expired_rows(table, cutoff),
        [("0a", 0, 1, 0, 1), ("unsalted", 0, 1, 0, 1)],
    )


def test_purge_keeps_compacted_table_sorted_and_partitioned_by_region(spark, table):
    old = "0a|2025-03-03 23:59:59:999|000000"
    new = "0a|2025-03-04 00:00:00:000|000000"
    table.upsert(
        make_cell_load(
            spark, ("z", "a", ""), (new, "b", ""), (old, "a", ""), (new, "a", "")
        )
    )
    maintenance.compact(table)
    maintenance.purge_expired_rows(table, datetime(2025, 3, 4))
    [folder] = table.log.folders(CELLS, table.log.live(CELLS))
    salted_cells = [(new.encode(), qualifier, b"") for qualifier in (b"a", b"b")]
    assert read_cells_by_file(folder) == [salted_cells, [(b"z", b"a", b"")]]
    assert "Exchange" not in explain_plan(table.cells())


def test_time_zone_migration_keeps_both_rows_in_dst_overlap(spark, table, tmp_path):
    dst_key, std_key = (f"0a|2025-10-26 0{hour}:30:00:000|000000" for hour in (0, 1))
    table.upsert(
        make_cell_load(
            spark, (dst_key, "time", "2025-10-26T00:30:00"), (std_key, "time", "?")
        )
    )
    target = CellTable.create(spark, str(tmp_path / "berlin"))
    merged_key = "0a|2025-10-26 02:30:00:000|000000"
    assert_rows(
        maintenance.migrate_zone(table, target, "UTC", "Europe/Berlin"),
        [
            (dst_key, "time", merged_key, "2025-10-26T02:30:00"),
            (std_key, "time", merged_key, "?"),
        ],
    )
    assert len(table.log.commits()) == 1
    with pytest.raises(ValueError, match="new table"):
        maintenance.migrate_zone(table, table, "UTC", "+08:00")
