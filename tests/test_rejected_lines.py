"""Tests for the line numbers reported for rejected lines. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from logcells import cli
from logcells.reports.rejected_lines import locate_rejects
from logcells.session import changed_settings
from logcells.sources import log_files
from logcells.sources.log_files import LogFiles
from tests.builders import log_line, write_logs
from tests.compare import assert_rows


@pytest.mark.parametrize("name", ["big.log", "_hidden/12:00.log"])
def test_line_numbers_are_continuous_across_file_blocks(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(log_files, "RANGE_BYTES", 300)
    bad_line_numbers = [1, *range(100, 220), 333, 500]
    lines = ["torn" if i in bad_line_numbers else f"key|q|{i}" for i in range(1, 501)]
    root = write_logs(
        tmp_path / "logs", {name: lines, "a.log": ["k|q|v", "|q|v"], "b.log": [""]}
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 300,
        "spark.sql.files.openCostInBytes": 1,
    }
    with changed_settings(spark, split_conf):
        lines_df = LogFiles(spark, root, "log").lines()
        assert lines_df.select("position.block").distinct().count() > 10
        rejects_df = locate_rejects(lines_df, "pipe")
    other_rejects = [
        ("a.log", 2, "empty_key", "|q|v"),
        ("b.log", 1, "too_few_fields", ""),
    ]
    assert_rows(
        rejects_df,
        [
            *((name, i, "too_few_fields", "torn") for i in bad_line_numbers),
            *other_rejects,
        ],
    )


def test_valid_and_empty_files_have_no_rejects(spark, tmp_path):
    root = write_logs(tmp_path / "logs", {"a.log": [log_line()], "b.log": []})
    assert_rows(locate_rejects(LogFiles(spark, root, ".log").lines(), "json"), [])


def test_check_logs_command_reports_rejected_json_lines(spark, tmp_path):
    lines = [log_line(), "{torn", log_line(type="")]
    root = write_logs(tmp_path / "logs", {"a/b.log": lines})
    report_path = str(tmp_path / "report")
    cli.main(["check-logs", "json", root, "--output", report_path])
    expected = [
        ("a/b.log", 2, "malformed", lines[1]),
        ("a/b.log", 3, "no_type", lines[2]),
    ]
    assert_rows(spark.read.parquet(report_path), expected)
