"""Test source mixing against a sequential reference scheduler and check its deviation bound."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import count
from math import ceil, floor

import pytest

from logcells.llm.mixing import mix_sources, schedule_sources, tempered_weights
from tests.compare import assert_rows
from tests.llm.samples import uses_python_udf, with_conflicting_columns


def make_corpus(spark, sizes):
    rows = list(enumerate(Counter(sizes).elements()))
    return spark.createDataFrame(rows, "doc_id bigint, source string").coalesce(3)


def reference_schedule(weights, block_counts):
    """Yield (slot, source, block, release, deadline) until a source is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    emitted = Counter()
    for slot in count():
        pending = [
            (
                name,
                emitted[name],
                floor(emitted[name] / w),
                ceil((emitted[name] + 1) / w),
            )
            for name, w in shares.items()
        ]
        next_block = min(
            (block for block in pending if block[2] <= slot), key=lambda block: block[3]
        )
        if emitted[next_block[0]] == block_counts[next_block[0]]:
            return
        emitted[next_block[0]] += 1
        assert all(
            abs(emitted[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )
        yield slot, *next_block


def to_fraction_weights(weights_df):
    """Collect weights into a dict of fractions, sorted by source to match the tie-break order."""
    return {
        name: Fraction(f"{weight:.12f}")
        for name, weight in weights_df.sort("source").collect()
    }


def test_slots_follow_earliest_deadline_first(spark):
    # Without release times, the highest-weight source would run several blocks ahead of its share.
    weights = {"hot": 23, "a": 1, "b": 1, "c": 1, "d": 2, "e": 5, "f": 1, "g": 3}
    sizes = dict.fromkeys(weights, 60) | {"hot": 900}
    scheduled_df = schedule_sources(make_corpus(spark, sizes), weights, block_size=3)
    assert not uses_python_udf(scheduled_df)
    rows = scheduled_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    expected = list(
        reference_schedule(weights, {name: size // 3 for name, size in sizes.items()})
    )
    actual = [
        (row.slot, row.source, row.block, row.release, row.deadline)
        for row in rows
        if row.selected
    ]
    assert_rows(actual, expected * 3)


def test_mix_is_ordered_and_independent_of_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    sizes = {"web": 200, "books": 30, "rare": 5, None: 5}
    weights = {"web": 2, "books": 1, None: 1, "absent": 9}
    mixes = [
        mix_sources(make_corpus(session, sizes), weights).collect()
        for session in (spark, other_session)
    ]
    assert mixes[0] == mixes[1]
    pooled_sources = [row.source if row.source in weights else None for row in mixes[0]]
    assert pooled_sources == ["web", "books", "web", None] * 10 + [
        "web",
        "books",
        "web",
    ]


def test_blocks_can_be_measured_in_tokens(spark):
    rows = [(i, "long", 10) for i in range(40)] + [
        (i, "short", None) for i in range(40, 140)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, source string, tokens int")
    mixed_df = mix_sources(
        docs_df, {"short": 1, "long": 1}, block_size=20, size="tokens"
    )
    assert Counter(row.source for row in mixed_df.collect()) == {
        "long": 10,
        "short": 100,
    }


def test_tempered_weights_downsample_only_the_large_source(spark):
    docs_df = make_corpus(spark, {"hot": 1600, "a": 100, "b": 100, "tiny": 1, None: 99})
    hot_weight = pytest.approx(1900 * 40 / (40 + 10 + 10 + 1 + 99**0.5), rel=1e-12)
    expected = {"hot": hot_weight, "a": 100, "b": 100, "tiny": 1, None: 99}
    assert dict(tempered_weights(docs_df).collect()) == expected


def test_mix_includes_single_row_and_null_sources(spark):
    sizes = {"a": 300, "b": 298, "tiny": 1, None: 1}
    docs_df = make_corpus(spark, sizes)
    weights_df = tempered_weights(docs_df)
    mixed_sources = [row.source for row in mix_sources(docs_df, weights_df).collect()]
    assert {"tiny", None} <= set(mixed_sources)
    assert mixed_sources == [
        slot[1] for slot in reference_schedule(to_fraction_weights(weights_df), sizes)
    ]
    assert_rows(mix_sources(docs_df, {"a": 50, None: 50}), docs_df)


def test_many_small_sources_are_fully_retained_under_skew(spark):
    small_sizes = {f"small {i}": 2 for i in range(2500)}
    docs_df = make_corpus(spark, small_sizes | {"odd": 7, "hot": 2500})
    row_counts = Counter(
        row.source for row in mix_sources(docs_df, tempered_weights(docs_df)).collect()
    )
    scale_factor = 7507 / (50 + 2500 * 2**0.5 + 7**0.5)
    assert abs(row_counts.pop("hot") - 50 * scale_factor) < 2
    assert abs(row_counts.pop("odd") - 7**0.5 * scale_factor) < 1
    assert row_counts == small_sizes


def test_source_with_under_a_thousandth_of_rows_is_fully_retained(spark):
    docs_df = make_corpus(spark, dict.fromkeys("abcdefghij", 1000) | {"rare": 9})
    assert (
        mix_sources(docs_df, tempered_weights(docs_df))
        .filter("source = 'rare'")
        .count()
        == 9
    )


@pytest.mark.parametrize("light_sources", [12, 150])
def test_fractional_weights_follow_earliest_deadline_first(spark, light_sources):
    rng = random.Random(light_sources)
    weights = {f"light {i}": 30 ** rng.random() for i in range(light_sources)}
    weights |= {"hot": 700.3, "warm": 211.7, "": 2.5, None: 1.9}
    block_counts = {name: ceil(weight) for name, weight in weights.items()} | {
        "hot": 1000
    }
    weight_rows = [*weights.items(), ("absent", 5.0), ("zero", 0.0)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    docs_df = make_corpus(
        spark,
        {name: 2 * num_blocks for name, num_blocks in block_counts.items()}
        | {"zero": 1},
    )
    scheduled_df = schedule_sources(docs_df, weights_df, block_size=2)
    assert not uses_python_udf(scheduled_df)
    rows = scheduled_df.collect()
    shares = {
        name: share
        for name, share in to_fraction_weights(weights_df).items()
        if name in weights
    }
    actual = [
        (row.slot, row.source, row.block, row.release, row.deadline)
        for row in rows
        if row.selected
    ]
    assert_rows(actual, list(reference_schedule(shares, block_counts)) * 2)
    assert len(rows) == docs_df.count()
    assert [row.source for row in rows if row.slot is None] == ["zero"]
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.source != "zero"
    )


def test_handles_edge_case_rows_conflicting_columns_and_unweighted_sources(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "zero"), (3, "unlisted"), (4, None)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string"),
        "slot row stream offset",
    )
    scheduled_df = schedule_sources(docs_df, {"a": 4, "zero": 0}).select(
        "source", "slot", "selected", "row"
    )
    unscheduled_rows = [
        (source, None, False, "clutter") for source in ("zero", "unlisted", None)
    ]
    assert_rows(
        scheduled_df,
        [("a", slot, True, "clutter") for slot in range(3)] + unscheduled_rows,
    )


def test_handles_empty_input_and_rejects_excessive_weight_sum(spark):
    empty_df = make_corpus(spark, {})
    assert_rows(mix_sources(empty_df, tempered_weights(empty_df)), [])
    with pytest.raises(ValueError, match="add up"):
        mix_sources(make_corpus(spark, {"a": 1, "b": 1}), {"a": 1, "b": 1_000_000})
