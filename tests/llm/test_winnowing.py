"""Tests for winnowing against a pure-Python rolling hash reference implementation."""

from __future__ import annotations

import re
import string

import pytest
import xxhash

from logcells.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    likeness,
    matches,
    winnow,
)
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)


def reference_winnow(
    text: str | None, size: int = 5, window: int = 8
) -> list[dict[str, int]]:
    spaced_text = re.sub("[\u3040-\u9fff]", r" \g<0> ", (text or "").lower())
    tokens = re.split(
        f"[{re.escape(string.punctuation + string.whitespace)}\xa0\u2000-\u303f]",
        spaced_text,
    )
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens if token
    ]
    ngrams, rolling_hash = [], 0
    for i, incoming in enumerate(token_hashes):
        outgoing = token_hashes[i - size] if i >= size else 0
        rolling_hash = ((rolling_hash ^ outgoing << size - 1) << 1 ^ incoming) % 2**64
        if i + 1 >= min(size, len(token_hashes)):
            ngrams.append((rolling_hash + 2**63) % 2**64 - 2**63)
    positions = {
        min(
            range(start, min(start + window, len(ngrams))),
            key=lambda i: (ngrams[i], -i),
        )
        for start in range(max(len(ngrams) - window + 1, bool(ngrams)))
    }
    return [{"position": i, "hash": ngrams[i]} for i in sorted(positions)]


def compute_fingerprints(docs_df, *winnow_args):
    return (
        winnow(docs_df, *winnow_args)
        .groupBy("doc_id")
        .agg(fingerprint().alias("marks"))
    )


def compare_pairs(spark, pairs, metric) -> list:
    a, b = (
        compute_fingerprints(make_documents_df(spark, enumerate(texts)))
        for texts in zip(*pairs)
    )
    return [
        row[1]
        for row in sorted(
            a.join(b, "doc_id").select("doc_id", metric(a.marks, b.marks)).collect()
        )
    ]


@pytest.mark.parametrize(("size", "window"), [(5, 8), (1, 3), (2, 2)])
def test_fingerprints_match_reference(spark, size, window):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "tie " * 40,
        "a b " * 20,
        prose(0, 30_000),
        *(prose(n, n) for n in range(30)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "hash position start others"
    )
    result_df = compute_fingerprints(docs_df, size, window)
    assert not uses_python_udf(result_df)
    assert winnow(docs_df).columns == ["doc_id", "start", "others", "position", "hash"]
    assert_rows(
        result_df, enumerate(reference_winnow(text, size, window) for text in texts)
    )


def test_shared_twelve_word_passage_is_matched_at_correct_offset(spark):
    pairs = []
    for offset in range(60):
        shared = prose(100 + offset, 12)
        pairs.append(
            (
                f"{shared} {prose(offset, 30)}",
                f"{prose(200 + offset, offset)}\n{shared.upper()} end",
            )
        )
    for offset, pair_matches in enumerate(compare_pairs(spark, pairs, matches)):
        assert {match.other_position - match.position for match in pair_matches} == {
            offset
        }


def test_similarity_ranges_from_zero_to_one(spark):
    a, b = prose(1, 400), prose(2, 400)
    scores = compare_pairs(
        spark, [(a, b), (a, None), (a, f"{a} {b}"), (a, a), (None, "?")], likeness
    )
    assert scores == [0, 0, pytest.approx(0.5, abs=0.1), 1, 1]


def test_fingerprint_formatting_and_empty_input(spark):
    result_df = compute_fingerprints(
        make_documents_df(spark, [(None, "Word!"), (2, None)])
    )
    expected = f"0:{xxhash.xxh64_intdigest(b'word', 42):X}"
    assert_rows(
        result_df.select(format_fingerprint(result_df.marks)), [(expected,), ("",)]
    )
    assert_rows(winnow(make_documents_df(spark, [])), [])
