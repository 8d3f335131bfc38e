"""Test the pipeline on synthetic data with low-quality text, duplicates and a shared passage."""

from __future__ import annotations

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from logcells.llm.corpus import PIECE_MODEL, SCHEMAS, tokenizer_path
from tests.compare import assert_rows
from tests.llm.samples import junk, prose, with_conflicting_columns

SHARED_PASSAGE = prose(-1, 60)
JUNK_DOC_IDS = range(300, 360)


def table(spark, rows):
    doc_rows = [
        (doc_id, text, "en", source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    return spark.createDataFrame(doc_rows, SCHEMAS["documents"]).coalesce(2)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    base_dir = str(tmp_path_factory.mktemp("corpus"))
    long_text = prose(1000, 3000)
    rows = [
        *((i, prose(i + 2, 60), "hot" if i >= 30 else "small") for i in range(300)),
        *((i, junk(i, 60), "small") for i in JUNK_DOC_IDS),
        *(
            (i, text, "small")
            for i, text in enumerate([long_text, long_text, f"{long_text} More."], 400)
        ),
        *(
            (i, f"{prose(i, 90)}\n{SHARED_PASSAGE}\n{prose(i + 50, 90)}", "small")
            for i in range(500, 504)
        ),
        (600, None, None),
    ]
    table(spark, rows).write.parquet(f"{base_dir}/documents.parquet")
    labels = [(i, int(i not in JUNK_DOC_IDS), 0) for i in range(JUNK_DOC_IDS.stop)]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{base_dir}/labels.parquet"
    )
    return base_dir


def test_pipeline_applies_all_stages(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    small_source_ids = sorted(row.doc_id for row in rows if row.source == "small")
    assert small_source_ids == [*range(30), 400, *range(500, 504)]
    assert 220 <= Counter(row.source for row in rows)["hot"] <= 235
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    texts = SentencePieceProcessor(tokenizer_path(PIECE_MODEL)).decode(
        [row.token_ids for row in rows]
    )
    assert [
        row.doc_id for row, text in zip(rows, texts) if SHARED_PASSAGE[50:200] in text
    ] == [500]


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_classifier", [3, 3, None]),
        ("simhash_near_dedup", [1, 3, None]),
        ("suffix_array_dedup", [3, None]),
        ("source_mixing", [1, 2, 3, 3, None]),
        ("sentencepiece", [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, stage, kept_ids
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    rows = [
        (1, None, None),
        (2, "", None),
        *[(3, prose(3, 50), None)] * 2,
        (None, prose(4, 50_000), None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "row score repeats slot token_ids"
    )
    result_df = run_stage(spark, docs_df, corpus_dir)
    assert stage == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert_rows([row[:1] for row in result_df.collect()], zip(kept_ids))
    assert_rows(run_stage(spark, table(spark, []), corpus_dir), [])
