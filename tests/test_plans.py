"""Tests for the physical plan properties that determine the cost of large loads."""

from __future__ import annotations

import re

import pytest

from logcells.plans import feeds, loads
from logcells.plans.loads import LoadRequest
from logcells.plans.tracked_loads import load_pipe_logs_strictly
from logcells.queries import parsing, tables
from logcells.session import changed_settings
from logcells.sources.datasets import SPREAD_SETTING, read_dataset
from tests import plain_model as model
from tests.builders import (
    executed_plans,
    make_lines_df,
    log_line,
    explain_plan,
    values,
    write_logs,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_bytes_read(spark) -> int:
    fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(stats.getBytesRead() for stats in fs_class.getAllStatistics())


def test_lines_are_validated_once_in_jvm(spark, data_dir):
    plan = explain_plan(
        feeds.json_writes_load(read_dataset(spark, data_dir, "json_log_lines")).together
    )
    assert count_shuffles(plan) == 0
    assert plan.count("parseJson") == plan.count("md5(") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("on_malformed", ["quarantine", "fail"])
@pytest.mark.parametrize(
    "style, write_shuffles", [("upsert", 0), ("bulk", 1), ("stage", 1)]
)
def test_full_json_load_scans_logs_once(
    spark, table, tmp_path, style, write_shuffles, on_malformed
):
    lines = [*(log_line(i) for i in range(100)), log_line(type="")]
    lines = [line.ljust(50_000) for line in lines]
    folder = write_logs(tmp_path / "logs", {"a.log": lines})
    options = feeds.LoadOptions(on_malformed)
    # By default Spark creates one split per core and each reads past its end, inflating bytes read.
    single_split = changed_settings(spark, {"spark.sql.files.minPartitionNum": 1})
    bytes_before = get_bytes_read(spark)
    with single_split, executed_plans(spark) as plans:
        if style == "stage":
            loads.stage_json_logs(spark, folder, str(tmp_path / "staging"), options)
        else:
            loads.load(table, LoadRequest("json", style, folder, options=options))
    assert get_bytes_read(spark) - bytes_before == pytest.approx(
        len("".join(lines)), rel=0.01
    )
    scan_plan = next(plan for plan in plans if "Scan text" in plan)
    assert scan_plan.count("parseJson") == scan_plan.count("md5(") == 1
    assert (
        sum(count_shuffles(plan) for plan in plans if "WriteFiles" in plan)
        == write_shuffles
    )
    assert not re.search(r"Python|Arrow|Pandas|\) Sort", scan_plan)


def test_hot_key_lines_are_aggregated_before_shuffle(spark):
    lines = [log_line(i % 3 and i, n=i) for i in range(600)]
    load = feeds.json_load(make_lines_df(spark, lines))
    assert not load.ranged and "rangepartitioning" not in explain_plan(load.cells)
    assert values(load.cells) == model.latest_cells(lines)


def test_strict_load_scans_logs_once(spark, table, tmp_path):
    with executed_plans(spark) as plans:
        load_pipe_logs_strictly(
            write_logs(tmp_path / "logs", {"log": ["k|q|v"]}), table
        )
    assert len(re.findall(r"\) Scan text", "".join(plans))) == 1


def test_cell_value_history_scans_table_once(spark, odd_dir):
    with executed_plans(spark) as plans:
        tables.cell_value_history(spark, odd_dir).collect()
    assert "".join(plans).count("stored_cells.parquet") == 1


def test_lines_are_repartitioned_only_when_configured(spark, data_dir):
    assert (
        count_shuffles(explain_plan(parsing.log_line_validation(spark, data_dir))) == 0
    )
    with changed_settings(spark, {SPREAD_SETTING: 4}):
        assert (
            count_shuffles(explain_plan(parsing.log_line_validation(spark, data_dir)))
            == 1
        )


def test_versions_are_partially_aggregated_before_shuffle(spark, data_dir):
    plan = explain_plan(tables.row_key_audit(spark, data_dir))
    assert count_shuffles(plan) == 1
    assert "partial_max" in plan
    assert "col_family" not in plan
