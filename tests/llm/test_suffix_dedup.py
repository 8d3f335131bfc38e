"""Test repeated passage detection against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logcells.llm.suffix_dedup import find_repeats, deduplicated_bytes, remove_repeats
from logcells.session import changed_settings
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def reference_repeats(rows, min_bytes=100):
    seen = set()
    for doc_id, text in sorted(rows):
        text_bytes = (text or "").encode()
        repeat_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - min_bytes + 1):
            if (window := text_bytes[start : start + min_bytes]) in seen:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_repeat in zip(text_bytes, repeat_mask) if not is_repeat
        )


def assert_matches_reference(spark, rows, min_bytes=100, runs_per_bucket=2000):
    repeats_df = find_repeats(
        make_documents_df(spark, rows), min_bytes, runs_per_bucket
    )
    assert_rows(
        repeats_df.select("doc_id", "repeats", deduplicated_bytes()),
        reference_repeats(rows, min_bytes),
    )


@pytest.mark.parametrize("runs_per_bucket", [2000, 3])
def test_finds_shared_passages_duplicates_and_repeats_within_documents(
    spark, runs_per_bucket
):
    passage = prose(0, 60)
    boundary_text = prose(1, 80).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, seed)} {passage} {prose(-seed, 30)}"
            for seed in range(10, 50)
        ),
        *[prose(2, 200)] * 12,
        *(f"<{size}{boundary_text[size : 2 * size]}{size}>" for size in (99, 100, 101)),
        boundary_text,
        "ab " * 900,
        "語" * 70,
        prose(3, 30) * 5,
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    assert_matches_reference(
        spark, list(zip(ids, texts)), runs_per_bucket=runs_per_bucket
    )


@pytest.mark.parametrize("min_bytes", [8, 21])
def test_handles_two_letter_alphabet_with_all_anchors_shared(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (i, "".join(rng.choices("ab", [4, 1], k=rng.randint(0, 200))))
        for i in range(60)
    ]
    assert_matches_reference(spark, rows, min_bytes, runs_per_bucket=40)


def test_very_long_texts(spark):
    long_text = prose(5, 40_000)
    assert_matches_reference(
        spark,
        [
            (1, long_text + long_text[70_000:70_400]),
            (2, long_text[65_000:140_000] + "!"),
        ],
    )


def test_matches_never_cross_document_boundaries(spark):
    text = prose(6, 40)[:120]
    assert_matches_reference(spark, [(1, text[:60]), (2, text[60:]), (3, text)])


def test_removal_preserves_rows_columns_and_multibyte_characters(spark):
    shared, other = prose(7, 40), prose(8, 40)
    # In UTF-8, "é" shares its last byte with "ũ" and its first byte with "è".
    rows = [
        (1, f"é{shared}é"),
        (2, f"ũ{shared}è"),
        (3, None),
        (4, other),
        (4, other),
        (None, other),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "repeats owner copy row others"
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [rows[0], (2, "ũè"), (3, None), (4, other), (4, ""), (None, "")]
    assert_rows(deduped_df, [(*row, *["clutter"] * 5) for row in expected])


def test_null_ids_rank_last_and_are_distributed_across_partitions(spark):
    texts = [prose(seed, 40) for seed in range(200)]
    rows = [(10**18, texts[0]), *((None, text) for text in [*texts, texts[1]])]
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped = remove_repeats(make_documents_df(spark, rows)).withColumn(
            "task", F.spark_partition_id()
        )
        deduped = deduped.collect()
    assert_rows(
        [row[:2] for row in deduped], [rows[0], *rows[2:-1], (None, ""), (None, "")]
    )
    assert max(Counter(row.task for row in deduped).values()) < len(rows) / 3


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeats(make_documents_df(spark, [])), [])
