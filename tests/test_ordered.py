"""Tests for operators that split skewed groups across tasks, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logcells.operators.as_of import nearest_match
from logcells.operators.components import connected_components
from logcells.operators.hot_keys import salted_left_join, with_group_totals
from logcells.operators.ordered import (
    SLICE_COLUMN,
    number_in_order,
    scan_in_order,
    with_slices,
)
from tests.compare import assert_rows


def test_sliced_scan_of_hot_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for step in range(4000):
        key = "hot" if step % 2 else f"k{rng.randrange(200)}"
        rows.append((key, step, step if rng.random() < 0.01 else None))
    expected = []
    for key, step, _ in rows:
        group = [
            (other_step, mark)
            for other_key, other_step, mark in rows
            if other_key == key
        ]
        marked = [(other_step, mark) for other_step, mark in group if mark is not None]
        prev_mark = max(
            (mark for other_step, mark in marked if other_step < step), default=None
        )
        next_mark = min(
            (mark for other_step, mark in marked if other_step > step), default=None
        )
        expected.append(
            (
                step,
                sum(other_step for other_step, _ in group if other_step <= step),
                prev_mark,
                next_mark,
            )
        )

    df = spark.createDataFrame(rows, "key string, step int, mark int")
    scanned = scan_in_order(
        with_slices(df, ["key"], ["step"]),
        ["key"],
        ["step"],
        sums={"total": F.col("step")},
        previous={"before": "mark"},
        following={"after": "mark"},
    ).collect()
    assert_rows(
        [(row.step, row.total, row.before, row.after) for row in scanned], expected
    )
    assert (
        max(Counter((row.key, row[SLICE_COLUMN]) for row in scanned).values())
        < len(rows) / 8
    )


@pytest.mark.parametrize("size", [0, 5, 2000])
def test_numbering_has_no_gaps_when_key_spans_slices(spark, size):
    cells = sorted(("m" if i % 2 else f"{i % 97:c}z", i) for i in range(size))
    ranks = {key: rank for rank, key in enumerate(sorted({key for key, _ in cells}), 1)}
    df = spark.createDataFrame(cells[::-1], "key string, no int")
    assert_rows(
        number_in_order(df, ["key", "no"], "number", "rank"),
        [
            (row_number, ranks[key], key, i)
            for row_number, (key, i) in enumerate(cells, 1)
        ],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_nearest_match(spark, forward):
    rng = random.Random(5)
    users = ["hot"] * 6 + ["a", "b", "", None]
    events = [
        (i, rng.choice(users), rng.randrange(400), rng.random() < 0.2)
        for i in range(900)
    ]
    expected = []
    for event_id, user, second, is_candidate in events:
        window = range(second, second + 6) if forward else range(second - 5, second + 1)
        candidates = [
            (ts, i)
            for i, uid, ts, eligible in events
            if eligible and user and uid == user
        ]
        in_window = [(ts, i) for ts, i in candidates if ts in window]
        if not is_candidate:
            expected.append(
                (
                    event_id,
                    (min if forward else max)(in_window, default=(None, None))[1],
                )
            )

    schema = "event_id bigint, uid string, second bigint, is_candidate boolean"
    timeline_df = spark.createDataFrame(events + events[:100], schema)
    matched_df = nearest_match(timeline_df, ["uid"], 5, forward=forward)
    assert_rows(matched_df.select("event_id", "match.event_id"), expected)


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_connected_components_of_chain_star_and_isolated_node(spark, links_per_batch):
    chain = [f"c{i}" for i in random.Random(9).sample(range(150), 150)]
    star = ["hub", *(f"s{i}" for i in range(100))]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in star),
        ("lone", "lone"),
    ]
    edges_df = spark.createDataFrame(edges * 2, "a string, b string")
    assert_rows(
        connected_components(edges_df, links_per_batch),
        [
            (node, min(nodes), len(nodes))
            for nodes in (chain, star, ["lone"])
            for node in nodes
        ],
    )


def test_connected_components_with_numeric_ids_and_empty_input(spark):
    edges_df = spark.createDataFrame([(5, -2), (7, 5), (9, 8)], "a bigint, b bigint")
    assert_rows(
        connected_components(edges_df),
        [(-2, -2, 3), (5, -2, 3), (7, -2, 3), (8, 8, 2), (9, 8, 2)],
    )
    assert_rows(connected_components(edges_df.limit(0)), [])


def test_salted_join_and_group_totals_spread_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(3000).withColumn(
        "key", F.expr("IF(id < 2990, -1, nullif(id, 2999))")
    )
    lookup_df = session.createDataFrame(
        [(-1, "hot"), (2990, "rare"), (7, "unused")], "key long, name string"
    )
    joined_df = salted_left_join(skewed_df, lookup_df, ["key"], "id")
    totals_df = with_group_totals(skewed_df, ["key"], "id", {"size": (F.sum, F.lit(1))})

    assert Counter(row.name for row in joined_df.collect()) == {
        "hot": 2990,
        "rare": 1,
        None: 9,
    }
    assert Counter(row.size for row in totals_df.collect()) == {
        2990: 2990,
        1: 9,
        None: 1,
    }
    for result_df in (joined_df, totals_df):
        partition_sizes = Counter(
            row.task
            for row in result_df.withColumn("task", F.spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < 1000
