"""Test token counts against encoding lengths from the tokenizers library."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from logcells.llm.corpus import BYTE_PAIR_MODEL, tokenizer_path
from logcells.llm.token_counts import BytePairModel, count_tokens
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

SPECIAL_TOKEN = "<|endoftext|>"


@pytest.mark.parametrize("name", [BYTE_PAIR_MODEL, "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x1FB00))]
    parts = [
        *"ab AB'1 \n\t.,İß\x1c\x85\xa0",
        "'s",
        "'ll",
        "the",
        SPECIAL_TOKEN,
        "<|startoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        SPECIAL_TOKEN.upper(),
        prose(1, 200_000),
        "ab" * 50_000,
        *("".join(rng.choices(parts, k=12)) for _ in range(2_000)),
        *(
            "".join(f"A{c}{c}1{c}. {c} " for c in characters[start : start + 8])
            for start in range(0, len(characters), 8)
        ),
    ]
    path = tokenizer_path(name)
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "n_tokens"
    )
    counts_df = docs_df.withColumn(
        "n_tokens", count_tokens("text", BytePairModel.read(path))
    )
    assert_rows(counts_df.drop("text"), enumerate(map(len, encodings)))


def test_empty_input_returns_no_rows(spark):
    model = BytePairModel.read(tokenizer_path(BYTE_PAIR_MODEL))
    assert_rows(make_documents_df(spark, []).select(count_tokens("text", model)), [])


def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path):
    config = json.loads(
        Path(tokenizer_path(BYTE_PAIR_MODEL)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        BytePairModel.read(str(tmp_path / "other.json"))
