"""Tests that approximate aggregates stay within their error bounds relative to exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from logcells.queries import ads, logs, sql, tables
from logcells.reports import estimates
from tests.builders import make_lines_df, log_line
from tests.compare import run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(
    columns: str, source: str, folder: str, where: str = "true"
) -> list[tuple]:
    return run_sql(
        f"SELECT {columns} FROM ({sql.build_statement(source)}) WHERE {where}", folder
    )[1]


def assert_quantile(value, sorted_values: list, quantile: float, error: float) -> None:
    lo = bisect_left(sorted_values, value)
    hi = bisect_right(sorted_values, value)
    assert lo < hi
    assert (
        lo / len(sorted_values) <= quantile + error
        and hi / len(sorted_values) >= quantile - error
    )


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sort_boundaries(spark, folder):
    row_keys = sorted(
        key for (key,) in query_exact_values("row_key", "log_item_cells", folder)
    )
    boundaries = sorted(logs.approx_sort_boundaries(spark, folder).collect())
    assert [percentile for percentile, _ in boundaries] == list(range(1, 100))
    for percentile, key in boundaries:
        assert_quantile(key, row_keys, percentile / 100, 0.002)


def test_sort_boundaries_with_no_cells_or_single_key(spark):
    assert (
        estimates.sort_boundaries(make_lines_df(spark, ["", log_line(list=[])])).count()
        == 0
    )
    assert estimates.sort_boundaries(make_lines_df(spark, [log_line()])).count() == 99


def assert_hot_keys(report_df, key_counts: Counter) -> None:
    total = key_counts.total()
    reported = {
        key: (estimate, total_writes)
        for key, estimate, total_writes in report_df.collect()
    }
    assert reported.keys() >= {
        key for key, count in key_counts.items() if count >= 0.002 * total
    }
    for key, (estimate, total_writes) in reported.items():
        assert total_writes == total
        assert (
            key_counts[key] >= 0.001 * total
            and abs(estimate - key_counts[key]) <= 0.001 * total
        )


def test_hot_row_keys(spark, folder):
    key_counts = Counter(
        key
        for source in ("pipe_log_cells", "checked_records")
        for (key,) in query_exact_values(
            "row_key", source, folder, "verdict = 'accepted'"
        )
    )
    assert_hot_keys(logs.approx_hot_row_keys(spark, folder), key_counts)


def test_detects_hot_keys_at_threshold_in_long_tail_distribution(spark):
    key_counts = Counter({f"near{count}": count for count in range(60, 260, 5)})
    key_counts.update(f"tail{i}" for i in range(100_000 - key_counts.total()))
    keys = random.Random(2).sample(sorted(key_counts.elements()), key_counts.total())
    keys_df = spark.createDataFrame([(key,) for key in keys], "row_key string")
    assert_hot_keys(estimates.hot_row_keys(keys_df), key_counts)


def test_qualifier_profile(spark, folder):
    versions_by_qualifier = defaultdict(list)
    stored_cells = run_sql(
        "SELECT qualifier, row_key, cell_value FROM stored_cells", folder
    )[1]
    for qualifier, *version in stored_cells:
        versions_by_qualifier[qualifier].append(version)
    profile = tables.approx_qualifier_profile(spark, folder).collect()
    assert sorted(row.qualifier for row in profile) == sorted(versions_by_qualifier)
    for row in profile:
        keys, values = zip(*versions_by_qualifier[row.qualifier])
        sizes = sorted(len(value.encode()) for value in values)
        assert (row.version_count, row.max_bytes) == (len(sizes), sizes[-1])
        assert_close(row.est_rows, len(set(keys)))
        assert_close(row.est_values, len(set(values)))
        assert_quantile(row.p50_bytes, sizes, 0.5, 0.005)
        assert_quantile(row.p99_bytes, sizes, 0.99, 0.005)


def test_ad_reach(spark, folder):
    users = defaultdict(list)
    is_show = "event_type = 'show' AND uid <> '' AND advertiser <> ''"
    for *group_key, uid in query_exact_values(
        "advertiser, event_time::DATE, uid", "ad_events", folder, is_show
    ):
        users[tuple(group_key)].append(uid)
    reach = ads.approx_ad_reach(spark, folder).collect()
    assert sorted(row[:2] for row in reach) == sorted(users)
    for advertiser, day, impressions, day_reach, week_reach in reach:
        week_users = {
            uid for lag in range(7) for uid in users[advertiser, day - timedelta(lag)]
        }
        assert impressions == len(users[advertiser, day])
        assert_close(day_reach, len(set(users[advertiser, day])))
        assert_close(week_reach, len(week_users))
