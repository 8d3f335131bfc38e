"""Tests that evaluate the models on held-out days."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from logcells.plans import models
from logcells.queries import sql
from logcells.queries.ads import TRAINING_CUTOFF
from logcells.sources.datasets import read_dataset
from tests.compare import assert_rows, run_sql


@pytest.fixture
def records(spark, data_dir):
    return read_dataset(spark, data_dir, "ad_records")


def query_scored_events(select_sql: str, data_dir: str) -> list[tuple]:
    query = f"WITH events AS ({sql.build_statement('ad_events')}) {select_sql}"
    return run_sql(f"{query} AND scored.event_time >= '{TRAINING_CUTOFF}'", data_dir)[1]


def area_under_roc(rows) -> float:
    positives = [score for _, score, label in rows if label is True]
    negatives = [score for _, score, label in rows if label is False]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def test_invalid_traffic_model_meets_min_auc_without_label_leakage(
    records, data_dir, tmp_path
):
    result = models.score_invalid_traffic(records, TRAINING_CUTOFF, str(tmp_path / "a"))
    scores = result.scores.collect()
    labels_sql = """
        SELECT ad_event_id, CASE valid_flag WHEN '0' THEN true WHEN '1' THEN false END
        FROM events AS scored WHERE true"""
    assert_rows(
        [(event_id, label) for event_id, _, label in scores],
        query_scored_events(labels_sql, data_dir),
    )
    assert area_under_roc(scores) >= 0.65
    assert result.quality["area_under_roc"] == pytest.approx(
        area_under_roc(scores), abs=1e-3
    )
    assert json.loads((tmp_path / "a" / "quality.json").read_text()) == result.quality

    is_before_cutoff = F.col("time_text") < TRAINING_CUTOFF.isoformat()
    masked_df = records.withColumn(
        "valid_flag", F.when(is_before_cutoff, F.col("valid_flag"))
    )
    masked_result = models.score_invalid_traffic(
        masked_df, TRAINING_CUTOFF, str(tmp_path / "b")
    )
    assert masked_result.quality["area_under_roc"] is None
    assert dict(row[:2] for row in masked_result.scores.collect()) == pytest.approx(
        dict(row[:2] for row in scores)
    )


def test_click_model_meets_min_auc_with_null_and_unseen_values(
    records, data_dir, tmp_path
):
    is_before_cutoff = F.col("time_text") < TRAINING_CUTOFF.isoformat()
    modified_df = records.withColumns(
        {
            "ak": F.when(is_before_cutoff, F.col("ak")).otherwise("a new app"),
            "ad_plan": F.when(is_before_cutoff, F.col("ad_plan")),
        }
    )
    scores = models.score_click_rate(
        modified_df, TRAINING_CUTOFF, str(tmp_path)
    ).scores.collect()
    labels_sql = """
        SELECT ad_event_id, EXISTS (
            FROM events AS click
            WHERE click.event_type = 'click'
                AND click.uid = scored.uid AND click.creative = scored.creative
                AND date_diff('second', scored.event_time, click.event_time) BETWEEN 0 AND 1800
        )
        FROM events AS scored WHERE event_type = 'show' AND uid <> '' AND creative <> ''"""
    assert_rows(
        [(event_id, label) for event_id, _, label in scores],
        query_scored_events(labels_sql, data_dir),
    )
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert area_under_roc(scores) >= 0.62


def test_scores_fall_back_to_prior_without_training_data(records, tmp_path):
    result = models.score_invalid_traffic(
        records, TRAINING_CUTOFF.replace(year=1), str(tmp_path)
    )
    assert {row.p_invalid for row in result.scores.collect()} == {0.5}
    assert result.quality["is_constant_prior"]
