"""Tests that each deterministic query returns the same rows as its reference SQL."""

from __future__ import annotations

import re

import pytest

from logcells.cli import QUERIES
from logcells.queries import sql
from tests.builders import explain_plan
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.list_sql_files().keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_without_cross_joins_or_python_udfs(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    assert_matches_sql(result_df, sql.build_statement(name), odd_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain_plan(result_df)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), sql.build_statement(name), empty_dir
    )


def test_only_approximate_model_and_replay_queries_lack_sql():
    queries_without_sql = (
        QUERIES.keys() - sql.list_sql_files().keys() - {"quarantine_replay"}
    )
    assert all(
        name.startswith("approx_") or name.endswith("_model")
        for name in queries_without_sql
    )
