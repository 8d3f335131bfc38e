"""Test the chain CRF against brute force, and the quality classifier on unseen synthetic text."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from logcells.llm.chain_crf import ChainCrf
from logcells.llm.quality import assess_quality, drop_low_quality, fit_quality_model
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    rows = [(i, prose(i, 10 + i % 90) if i % 5 else junk(i, 80)) for i in range(400)]
    labels = [(i, int(i % 5 > 0)) for i in range(400)]
    edge_case_labels = [(1, 1), (2, 0), (3, None), (None, 0), (400, 0), (999, 7)]
    return fit_quality_model(
        make_documents_df(spark, [*rows, rows[7], (400, None), (None, "no id")]),
        spark.createDataFrame(labels + edge_case_labels, "doc_id bigint, label int"),
        max_examples=300,
    )


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    crf = ChainCrf(rng.normal(size=6), rng.normal(size=(2, 2)))
    features = rng.integers(6, size=(3, length))
    is_first = np.isin(np.arange(length), [0, 4, 5])
    sequences = np.array(list(product([0, 1], repeat=length)))
    transition_scores = (
        crf.transitions[np.roll(sequences, 1, axis=1), sequences] @ ~is_first
    )
    potentials = np.exp(sequences @ crf.weights[features].sum(0) + transition_scores)
    assert crf.marginals(features, is_first) == pytest.approx(
        potentials @ sequences / potentials.sum()
    )


def test_fitted_crf_labels_ambiguous_item_from_its_neighbours():
    labels = np.tile([0] * 10 + [1] * 10, 20)
    features = np.where(np.arange(400) % 3 == 1, 2, labels)[None]
    crf = ChainCrf(np.zeros(3), np.zeros((2, 2))).fitted(
        features, np.arange(400) == 0, labels, 0.1
    )
    bad_context_prob, good_context_prob = crf.marginals(
        np.array([[0, 2, 0, 1, 2, 1]]), np.arange(6) % 3 == 0
    )[[1, 4]]
    assert bad_context_prob < 0.1 < 0.9 < good_context_prob


def test_drops_only_low_quality_documents_on_unseen_data(spark, model):
    good_rows = [(i, prose(i, 8 + i % 150)) for i in range(1000, 1100)] + [
        (None, prose(1, 200_000))
    ]
    bad_rows = [(i, junk(i, 40 + i % 150)) for i in range(2000, 2100)] + [
        (1, None),
        (2, " \n "),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, good_rows + bad_rows + good_rows[:3]),
        "score line_scores",
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), good_rows + good_rows[:3])


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        make_text(seed, 40).replace("\n", " ")
        for seed, make_text in enumerate([prose, prose, junk, junk, prose])
    ]
    docs_df = make_documents_df(
        spark, enumerate(["\n\n".join(lines), *EDGE_CASE_TEXTS])
    )
    mixed_result, *edge_case_results = (
        row[0] for row in docs_df.select(assess_quality("text", model)).collect()
    )
    assert [round(score) for score in mixed_result.line_scores] == [1, 1, 0, 0, 1]
    assert mixed_result.score == pytest.approx(
        np.average(mixed_result.line_scores, weights=[len(x.encode()) for x in lines])
    )
    assert [row.score for row in edge_case_results[:4]] == [0] * 4
    assert all(0 <= row.score <= 1 for row in edge_case_results)


def test_untrained_model_keeps_non_empty_text(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(
        empty_df, spark.createDataFrame([], "doc_id bigint, label int")
    )
    assert_rows(drop_low_quality(empty_df, model), [])
    assert_rows(
        drop_low_quality(make_documents_df(spark, [(1, "### !!"), (2, None)]), model),
        [(1, "### !!")],
    )
