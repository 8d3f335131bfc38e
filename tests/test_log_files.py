from __future__ import annotations

import pytest
from pyarrow.fs import LocalFileSystem

from logcells import storage
from logcells.session import changed_settings
from logcells.sources import log_files
from logcells.sources.log_files import LogFiles
from tests.builders import write_logs
from tests.compare import assert_rows

FILES = {
    "a/1.log": ["é", "", "é"],
    "a/b {x}/2 +%20[1].log": ["two"],
    "c/catalog": ["three"],
    "c/empty.log": [],
    "c/LOUD.LOG": ["no"],
    "old.log/notes.txt": ["no"],
}


@pytest.fixture
def root(tmp_path) -> str:
    return write_logs(tmp_path / "log root", FILES)


def test_suffixes_match_file_names_recursively(spark, root):
    dot_log_sizes = [
        ("a/1.log", 3, 4),
        ("a/b {x}/2 +%20[1].log", 1, 3),
        ("c/empty.log", 0, 0),
    ]
    expected = [(suffix, *file) for suffix in (".log", "log") for file in dot_log_sizes]
    sizes_df = LogFiles(spark, root, [".log", "log"]).sizes()
    assert_rows(sizes_df, [*expected, ("log", "c/catalog", 1, 5)])
    assert LogFiles(spark, root, ".log").count() == 3


def test_reads_mixed_folder_and_file_paths(spark, root):
    files = LogFiles(spark, [f"{root}/a/b {{x}}", f"file:{root}/c/catalog"], "log")
    expected = [("a/b {x}/2 +%20[1].log", "two"), ("c/catalog", "three")]
    assert_rows(files.lines().drop("position"), expected)


def test_files_from_overlapping_paths_are_deduplicated(spark, root):
    files = LogFiles(spark, [f"{root}/c", f"{root}/c/catalog", f"{root}/c/"], "log")
    assert_rows(files.lines().drop("position"), [("catalog", "three")])


def test_folder_without_matches_returns_no_rows(spark, root):
    files = LogFiles(spark, f"{root}/old.log", ".log")
    assert files.sizes().count() == files.listing().count() == 0


def test_missing_or_invalid_folder_raises(spark, root):
    with pytest.raises(FileNotFoundError):
        LogFiles(spark, [root, f"{root}/missing"], ".log")
    with pytest.raises(FileNotFoundError):
        LogFiles.in_folder(spark, f"{root}/a/1.log", ".log")
    with pytest.raises(TypeError, match="exactly one"):
        LogFiles.in_folder(spark, [root, root], ".log")


def test_positions_preserve_line_order_across_splits(spark, tmp_path):
    lines = [str(i * 7919 % 1000) for i in range(1000)]
    folder = write_logs(tmp_path, {"big.log": lines})
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = LogFiles(spark, folder, ".log").lines().collect()
    assert len({row.position.block for row in rows}) > 5
    assert [row.raw_line for row in sorted(rows, key=lambda row: row.position)] == lines


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    # The corrupted line is synthetic.
    (tmp_path / "a.log").write_bytes(b"k|q|\xff\n")
    assert (
        LogFiles(spark, str(tmp_path), ".log").lines().first().raw_line == "k|q|\ufffd"
    )


def test_paths_unsupported_by_spark_are_read_once_with_original_names(spark, tmp_path):
    names = [
        "a.log",
        "_b.log",
        ".c.log",
        "_n/d.log",
        "x-12:00.log",
        "1:2/e.log",
        "_k=v/f.log",
        ".log",
    ]
    root = write_logs(
        tmp_path,
        {**{name: [name] for name in names}, "_empty.log": [], "_other": ["no"]},
    )
    files = LogFiles(spark, root, ".log")
    expected = [(".log", name, 1, len(name)) for name in names]
    assert_rows(files.sizes(), [*expected, (".log", "_empty.log", 0, 0)])
    assert_rows(
        files.only(names[3:5]).lines().drop("position"), zip(names[3:5], names[3:5])
    )


def test_byte_range_reader_splits_lines_like_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_files, "RANGE_BYTES", 7)
    # The mixed line endings and the corrupted byte are synthetic.
    content = b"\xef\xbb\xbfone\r\n\n\rfour\nsixsix\nlonger than two ranges\r\xff\xc2\x85\r\nlast"
    for name in ("a.log", "_a.log"):
        (tmp_path / name).write_bytes(content)
    rows = LogFiles(spark, str(tmp_path), ".log").lines().collect()
    lines = [
        row.raw_line
        for row in sorted(rows, key=lambda row: (row.file_path, row.position))
    ]
    assert lines == 2 * [
        "one",
        "",
        "",
        "four",
        "sixsix",
        "longer than two ranges",
        "\ufffd\x85",
        "last",
    ]


def test_unreadable_folder_raises(spark, root, monkeypatch):
    class RestrictedFileSystem(LocalFileSystem):
        def get_file_info(self, selector):
            if getattr(selector, "base_dir", "").endswith("/c"):
                raise PermissionError(selector.base_dir)
            return super().get_file_info(selector)

    monkeypatch.setattr(
        storage,
        "open_in_task",
        lambda path: (RestrictedFileSystem(), path.removeprefix("file:")),
    )
    with pytest.raises(PermissionError):
        LogFiles(spark, root, ".log").lines()


def test_listing_falls_back_to_hadoop_for_scheme_unsupported_by_arrow(
    spark, root, monkeypatch
):
    def raise_unknown_scheme(path):
        raise OSError(f"unknown scheme in {path}")

    arrow_listing = sorted(storage.walk(spark, root))
    monkeypatch.setattr(storage, "open_in_task", raise_unknown_scheme)
    assert sorted(storage.walk(spark, root)) == arrow_listing
