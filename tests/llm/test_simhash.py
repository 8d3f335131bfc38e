"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
import xxhash

from logcells.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from logcells.session import changed_settings
from tests.builders import executed_plans
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_connected_components,
    prose,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=4):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    group_ids = reference_connected_components(fingerprints, similar_pairs)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_ids[doc_id])
        for doc_id in fingerprints
    ]


def make_near_duplicate_chain(seed: int, num_texts: int) -> list[str]:
    """Generate a chain of near-duplicates, each differing from the previous text by one word."""
    words, texts = prose(seed, 250).split(), []
    for step in range(num_texts):
        words[step * 7 % len(words)] = f"edit{step}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(shard_width=3, block_size=3),
        SimHashSettings(max_distance=6, shard_width=0, block_size=50),
    ],
)
def test_groups_match_brute_force(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_chain(1, 90),
        *make_near_duplicate_chain(2, 60),
        *[prose(3, 40)] * 70,
    ]
    rows = list(zip(range(500, -10_000, -7), texts))
    expected = reference_groups(rows, settings.max_distance)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 50
    assert_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), settings), expected
    )


def test_long_text_is_hashed_without_truncation(spark):
    rows = [
        (1, prose(4, 70_000)),
        (2, "SAME words\tin  other case"),
        (3, "same WORDS in other\ncase"),
    ]
    assert_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)),
        reference_groups(rows),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c, d = (prose(seed, 60) for seed in range(4))
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (9, a),
        (5, b),
        (None, c),
        (None, d),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row identity copy"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(5, a), (5, b), (None, c), (None, d), (2, None)],
    )


def test_shuffles_text_once_after_map_side_deduplication(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [(i % 3, prose(i % 3, 20)) for i in range(30)])
    )
    no_broadcasts = changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    with no_broadcasts, executed_plans(spark) as plans:
        assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:row|text)#", plans[-1])) == 1
    assert re.search(r"row_number\(\), 1, Partial", plans[-1])


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicate_groups(make_documents_df(spark, [])), [])


def test_rejects_settings_that_could_miss_pairs():
    with pytest.raises(ValueError, match="shard_width"):
        SimHashSettings(max_distance=6)
