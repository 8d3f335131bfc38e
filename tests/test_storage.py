"""Tests for scratch directories, marker files and the commit log."""

from __future__ import annotations

from unittest import mock

import pytest

from logcells import storage
from logcells.sinks import commit_log
from tests.builders import Killed


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped = storage.scratch_folder(spark, "before")
    with storage.scratch_scope():
        outer = storage.scratch_folder(spark, "outer")
        with pytest.raises(Killed), storage.scratch_scope():
            inner = storage.scratch_folder(spark, "inner")
            raise Killed
        assert [storage.exists(spark, path) for path in (outer, inner)] == [True, False]
    assert [storage.exists(spark, path) for path in (unscoped, outer)] == [True, False]


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    ):
        assert storage.scratch_folder(spark, "job").startswith(f"file:{tmp_path}/job-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(mock_spark, "job")


def test_marker_file_is_created_only_once(spark, tmp_path):
    path = str(tmp_path / "marker")
    assert storage.read_text(spark, path) is None
    assert [
        storage.create_text_atomically(spark, path, text) for text in ("é", "other")
    ] == [True, False]
    assert storage.read_text(spark, path) == "é"
    assert storage.list_names(spark, str(tmp_path)) == ["marker"]


def test_long_commit_log_loads_from_pack_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commit_log, "COMMITS_PER_PACK", 5)
    log = commit_log.CommitLog(spark, str(tmp_path))
    commits = tuple(log.commit(f"batch\n{i}", {}) for i in range(11))
    with mock.patch.object(storage, "read_text", wraps=storage.read_text) as read_text:
        assert commit_log.CommitLog(spark, str(tmp_path)).commits() == commits
    assert read_text.call_count == 5
