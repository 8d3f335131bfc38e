"""Tests for erasure, repair, backups and replay, including crash recovery. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from logcells.errors import VerificationError
from logcells.plans import backups, loads
from logcells.plans.copy_repair import repair_replica
from logcells.plans.erasure import erase_accounts
from logcells.plans.loads import LoadRequest
from logcells.plans.replay import replay_quarantine
from logcells.queries import sql
from logcells.queries.records import quarantine_replay
from logcells.schema import VERSION_SCHEMA
from logcells.sinks.cell_table import CellTable
from logcells.sources.datasets import SCHEMAS
from tests import plain_model as model
from tests.builders import (
    Killed,
    make_cell_load,
    killed_at_commit,
    log_line,
    values,
    write_logs,
)
from tests.compare import assert_rows, run_sql


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_erasure_deletes_entire_rows_and_is_idempotent(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "logcells.operators.versions.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    retained_cells = [("e2", "tid", "a"), ("A", "uid", "a ")]
    table.upsert(
        make_cell_load(
            spark,
            ("a", "q", ""),
            ("e1", "uid", "a"),
            ("e1", "uid2", "b"),
            *retained_cells,
        )
    )
    table.upsert(make_cell_load(spark, ("e1", "uid", "edited")))
    requested_at = datetime(2025, 3, 5)
    rows = [
        (1, "a", None),
        (2, "a", requested_at),
        (3, "b", None),
        (4, "unknown", requested_at),
        (5, " ", requested_at),
    ]
    requests_df = spark.createDataFrame(rows, SCHEMAS["erasure_requests"])
    with killed_at_commit(), pytest.raises(Killed):
        erase_accounts(requests_df, table)
    assert table.versions().count() == 6

    result = erase_accounts(requests_df, table)
    rerun_result = erase_accounts(requests_df, table)
    accounts = [
        ("a", 2, 4, requested_at),
        ("b", 1, 3, None),
        ("unknown", 0, 0, requested_at),
    ]
    totals = [("removed", "", 2, 4, None), ("kept", "", 2, 2, None)]
    assert_rows(result.report, [("account", *account) for account in accounts] + totals)
    assert_rows(result.rejected, rows[-1:])
    assert_rows(rerun_result.report.filter("row_count > 0"), totals[1:])
    assert len(result.superseded) == 2
    assert not any(
        file.startswith(tuple(result.superseded))
        for file in table.versions().inputFiles()
    )


def test_interrupted_replica_repair_converges_on_retry(spark, table, tmp_path):
    table.upsert(
        make_cell_load(
            spark, ("aa", "q", "same"), ("bb", "q", ""), ("cc", "q", "right")
        )
    )
    replica = CellTable.create(spark, str(tmp_path / "copy"))
    replica.upsert(
        make_cell_load(
            spark, ("aa", "q", "old"), ("cc", "q", "Right"), ("cc", "extra", "1")
        )
    )
    replica.upsert(make_cell_load(spark, ("aa", "q", "same"), ("cc", "extra", "2")))
    with killed_at_commit(2), pytest.raises(Killed):
        repair_replica(table, replica)
    retry_result = repair_replica(table, replica)
    assert_rows(retry_result.prefixes, [("cc",)])
    assert_rows(retry_result.cells, [("cc", "extra", "extra", "2", None)])
    assert values(replica.cells()) == values(table.cells())
    assert replica.versions().filter("row_key = 'aa'").count() == 2


def test_backups_resume_restore_by_date_and_detect_corruption(spark, table, tmp_path):
    timestamps = [
        datetime(2025, 3, 1, 23, 59),
        datetime(2025, 3, 2),
        datetime(2025, 3, 2),
        datetime(2025, 3, 4),
    ]
    stored_cells = [
        ("k", "ext", "q", value, ts) for value, ts in zip("dccb", timestamps)
    ]
    spark.createDataFrame(stored_cells, VERSION_SCHEMA).write.parquet(
        str(tmp_path / "old")
    )
    table.set_split_points(["a"])
    table.set_split_points(["b"])
    table.adopt(str(tmp_path / "old"), "old")
    backup_dir = str(tmp_path / "backups")
    with killed_at_commit(2), pytest.raises(Killed):
        backups.create_daily_backups(table, backup_dir, through=date(2025, 3, 3))
    backup_commits = backups.create_daily_backups(
        table, backup_dir, through=date(2025, 3, 4)
    )
    assert [commit.details["after_day"] for commit in backup_commits] == [
        "2025-03-01",
        "2025-03-02",
    ]
    assert_rows(
        backups.backup_report(spark, backup_dir).select("saved_versions"), [(1,)] * 3
    )

    restored = backups.restore_backup(
        spark, backup_dir, date(2025, 3, 2), str(tmp_path / "restored")
    )
    assert values(restored.cells()) == {("k", "q"): "c"}
    with pytest.raises(VerificationError, match="lacks"):
        backups.verify_restored(restored, table, date(2025, 3, 4))
    restored.upsert(make_cell_load(spark, ("k", "q", "a")))
    assert values(restored.cells()) == {("k", "q"): "a"}

    with pytest.raises(FileNotFoundError):
        backups.restore_backup(
            spark, backup_dir, date(2025, 3, 3), str(tmp_path / "other")
        )
    for file in (tmp_path / "backups").rglob("*=2025-03-01/*.parquet"):
        file.write_bytes(b"")
    with pytest.raises(VerificationError, match="incomplete"):
        backups.restore_backup(
            spark, backup_dir, date(2025, 3, 4), str(tmp_path / "other")
        )


def test_quarantine_replay_releases_only_loaded_lines_and_is_idempotent(
    spark, table, tmp_path
):
    files = {
        "json/a.log": ["torn", "torn", "", "bad"],
        "pipe/log": ["k|kept|v", "k|q", "k|r"],
    }
    root = write_logs(tmp_path / "logs", files)
    for feed in ("json", "pipe"):
        loads.load(table, LoadRequest(feed, "upsert", f"{root}/{feed}"))
    rows = [
        ("a.log", "torn", "an older mend"),
        ("a.log", "torn", log_line()),
        ("a.log", "torn", None),
        ("a.log", "bad", "{}"),
        ("other.log", "", log_line(uid="ignored")),
        ("log", "k|r", "k|q|z"),
        ("log", "k|q", "k|q|newer"),
        ("log", "k|kept|v", "k|kept|ignored"),
    ]
    corrections_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], SCHEMAS["line_mends"]
    )
    with killed_at_commit(3), pytest.raises(Killed):
        replay_quarantine(table, corrections_df)
    assert table.rejects().count() == 6

    event_cells = {
        qualifier: value
        for (_, qualifier), value in model.latest_cells([log_line()]).items()
    }
    assert_rows(
        replay_quarantine(table, corrections_df),
        [
            (
                "json",
                "a.log",
                "torn",
                "malformed",
                "accepted",
                0,
                model.row_key(log_line()),
                event_cells,
            ),
            ("json", "a.log", "", "blank_line", None, 1, None, None),
            ("json", "a.log", "bad", "malformed", "no_data", 1, None, None),
            (
                "pipe",
                "log",
                "k|q",
                "too_few_fields",
                "accepted",
                0,
                "k",
                {"kept": "v", "q": "newer"},
            ),
            (
                "pipe",
                "log",
                "k|r",
                "too_few_fields",
                "accepted",
                0,
                "k",
                {"kept": "v", "q": "newer"},
            ),
        ],
    )
    commits = table.log.commits()
    replay_quarantine(table, corrections_df)
    assert table.log.commits() == commits


def test_dry_run_replay_accounts_for_every_rejected_line(spark, odd_dir):
    rejected_sql = f"""
        SELECT feed, file_path, raw_line, verdict, count(*)
        FROM (
            SELECT 'json' AS feed, '.log' AS suffix, file_path, raw_line, verdict
            FROM ({sql.build_statement("log_line_validation")}) JOIN json_log_lines USING (line_id)
            UNION ALL
            SELECT 'pipe', 'log', file_path, raw_line, verdict
            FROM ({sql.build_statement("pipe_log_cells")}) JOIN pipe_log_lines USING (line_id)
        )
        WHERE verdict <> 'accepted' AND ends_with(file_path, suffix)
        GROUP BY ALL"""
    reject_counts = {row[:4]: row[4] for row in run_sql(rejected_sql, odd_dir)[1]}
    rows = quarantine_replay(spark, odd_dir).collect()
    assert_rows([row[:4] for row in rows], reject_counts)
    for row in rows:
        assert row.held_lines == (
            0 if row.mend_verdict == "accepted" else reject_counts[row[:4]]
        )
    assert {row.feed for row in rows if row.cells} == {"json", "pipe"}
