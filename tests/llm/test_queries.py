"""Test the built-in queries on the sample corpus against reference SQL or held-out labels."""

from __future__ import annotations

import os

import duckdb
import pytest

from logcells.llm import queries, sql
from logcells.llm.corpus import SCHEMAS, read_corpus
from logcells.sources.datasets import dataset_path
from tests.compare import assert_rows


@pytest.mark.parametrize("name", ["repeated_passages", "embedding_groups"])
def test_query_matches_reference_sql(spark, name):
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{dataset_path(corpus_dir, table)}'"
            )
        expected = connection.sql(sql.get_query_sql(name))
        result_df = getattr(queries, name)(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "rare_class", "min_recall"),
    [
        (queries.quality_scores, "quality", 0, 0.97),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_held_out_recall_and_precision_meet_thresholds(
    spark, query, label, rare_class, min_recall
):
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores_df = query(spark, corpus_dir).filter("held_out")
    rows = scores_df.join(read_corpus(spark, corpus_dir, "labels"), "doc_id").collect()
    predicted_ids = {row.doc_id for row in rows if row.predicted == rare_class}
    actual_ids = {row.doc_id for row in rows if row[label] == rare_class}
    assert len(predicted_ids & actual_ids) / len(actual_ids) >= min_recall
    assert len(predicted_ids & actual_ids) / len(predicted_ids) >= 0.95


def test_detected_text_language_matches_declared_language(spark, data_dir):
    rows = queries.page_languages(spark, data_dir).collect()
    assert len(rows) == read_corpus(spark, data_dir, "pages").count()
    assert sum(row.text_lang == row.declared_lang for row in rows) / len(rows) >= 0.95
