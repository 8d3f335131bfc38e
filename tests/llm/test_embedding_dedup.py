"""Test the grid order join against brute-force pairwise cosine similarity."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from logcells.llm.embedding_dedup import (
    GridJoinSettings,
    find_candidate_intervals,
    find_near_duplicate_vectors,
)
from tests.compare import assert_rows
from tests.llm.samples import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "settings"),
    [
        (3, GridJoinSettings(min_cosine=0.995, block_size=40, axis_sample=50)),
        (12, GridJoinSettings()),
    ],
)
def test_neighbour_counts_and_groups_match_brute_force(spark, dimensions, settings):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(1500, dimensions))
    vectors[:300] = vectors[0]
    vectors[300:600] = vectors[300] + rng.normal(scale=0.2, size=(300, dimensions))
    rng.shuffle(vectors)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= settings.min_cosine
    group_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(is_similar).tolist()
    )
    assert_rows(
        find_near_duplicate_vectors(
            spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), settings
        ),
        [
            (vec_id, match_count - 1, group_ids[vec_id], group_ids[vec_id] == vec_id)
            for vec_id, match_count in enumerate(is_similar.sum(1).tolist())
        ],
    )


def test_distant_intervals_are_skipped():
    points = np.linspace(0, 16, 1024)[:, None]
    full_range = slice(0, len(points))
    block_pairs = {
        (a.start // 64, b.start // 64)
        for a, b in find_candidate_intervals(points, full_range, full_range, 0.5, 64)
    }
    assert block_pairs == {(a, b) for a in range(16) for b in (a, a + 1) if b < 16}


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_rows = list(
        enumerate([None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2, 100)
    )
    similar_rows = [
        (7, [1e300, 1e299]),
        (5, [1e-300, 0.0]),
        (5, [1e-300, -0.0]),
        (None, [2.0, 0.0]),
    ]
    unmatched_rows = [(8, [1.0, 0.0, 0.0]), (9, [-1.0, 0.0])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(invalid_rows + similar_rows + unmatched_rows, SCHEMA),
        "node copies kept",
    )
    assert_rows(
        find_near_duplicate_vectors(vectors_df),
        [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows + unmatched_rows]
        + [(vec_id, 3, 5, vec_id == 5) for vec_id, _ in similar_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)), [])
