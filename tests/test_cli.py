"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from logcells import cli
from logcells.sinks.cell_table import CellTable
from tests import plain_model as model
from tests.builders import log_line, values, write_logs
from tests.compare import assert_rows


def test_load_scan_and_purge_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.strip()

    table_path = tmp_path / "table"
    log_dir = write_logs(
        tmp_path / "logs", {"json/a.log": [log_line()], "pipe/log": ["guest|town|x"]}
    )
    run_cli("create-table", table_path)
    run_cli(
        "publish",
        run_cli("stage-json", f"{log_dir}/json", tmp_path / "staging"),
        table_path,
    )
    assert (
        run_cli(
            "load", "pipe", "bulk", f"{log_dir}/pipe", table_path, "--name", "towns"
        )
        == "towns"
    )

    run_cli(
        "scan", table_path, "2025-03-09", "2025-03-10", "--output", tmp_path / "scan"
    )
    assert values(spark.read.parquet(str(tmp_path / "scan"))) == model.latest_cells(
        [log_line()]
    )
    run_cli("purge", table_path, "2025-03-10", "--report", tmp_path / "report")
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")).select("removed_rows"),
        [(0,), (1,)],
    )
    assert values(CellTable(spark, str(table_path)).cells()) == {("guest", "town"): "x"}


def test_deliver_uses_specified_client_class(spark, tmp_path, capsys):
    log_dir = write_logs(tmp_path / "logs", {"a.log": [log_line()]})
    store_dir = tmp_path / "store"
    client = "logcells.sinks.client:RecordingClient"
    options = ["--create-table", "--client-args", str(store_dir)]
    cli.main(
        ["deliver", "json", log_dir, client, "events", str(tmp_path / "bad"), *options]
    )
    assert capsys.readouterr().out == "1\n"
    assert sorted(path.suffix for path in (store_dir / "events").iterdir()) == [
        ".json",
        ".parquet",
    ]


def test_missing_table_exits_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["compact", str(tmp_path)])
    assert capsys.readouterr().err == f"logcells: no cell table at {tmp_path}\n"


def test_query_prints_first_rows(spark, data_dir, capsys):
    cli.main(["query", "pipe_log_cells", data_dir])
    assert "accepted" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["stage-json", "logs"],
        ["upsert-pipe", "a", "b", "table"],
        ["load", "xml", "bulk", "a", "t"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
