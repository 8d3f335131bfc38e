"""Test the piece transducer against SentencePiece, and the encode/decode round trip in Spark."""

from __future__ import annotations

import random
from array import array
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from logcells.llm.corpus import PIECE_MODEL, tokenizer_path
from logcells.llm.piece_transducer import SPACE, Normaliser, PieceModel, PieceTransducer
from logcells.llm.sentence_pieces import decode, encode
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(PIECE_MODEL)


def write_modified_model(path: str, output_dir: Path, modify_proto) -> str:
    proto = ModelProto.FromString(Path(path).read_bytes())
    modify_proto(proto)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "altered.model")


def concat_random_pieces(model: PieceModel, num_texts: int) -> list[str]:
    """Concatenate random pieces to exercise merges across piece boundaries."""
    rng = random.Random(0)
    pieces = [*model.ids, *[" "] * 5_000, *"\n語😀" * 300]
    return [
        "".join(rng.choices(pieces, k=6)).replace(SPACE, " ") for _ in range(num_texts)
    ]


def make_encoder(model: PieceModel):
    normalise = Normaliser(model)
    transducer = PieceTransducer(model)
    return lambda text: array(
        "i", next(transducer.shortest_paths([normalise(text)]))
    ).tolist()


def test_bpe_shortest_path_matches_sentencepiece(path):
    model = PieceModel.read(path)
    char_runs = [f"x{char * length}x" for char in " -=a." for length in range(1, 70)]
    texts = [*EDGE_CASE_TEXTS[1:], *char_runs, *concat_random_pieces(model, 5_000)]
    assert list(map(make_encoder(model), texts)) == SentencePieceProcessor(path).encode(
        texts
    )


def test_unigram_shortest_path_matches_sentencepiece(path, tmp_path):
    def to_unigram(proto: ModelProto) -> None:
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        # Use synthetic scores whose sums are exact in single precision.
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -1 - piece_id * 7919 % 9973 / 1024

    unigram_path = write_modified_model(path, tmp_path, to_unigram)
    model = PieceModel.read(unigram_path)
    texts = [*EDGE_CASE_TEXTS[1:], *concat_random_pieces(model, 1_000)]
    assert list(map(make_encoder(model), texts)) == SentencePieceProcessor(
        unigram_path
    ).encode(texts)


def test_normaliser_applies_rewrite_rules_and_collapses_whitespace(path, tmp_path):
    def add_rules(proto: ModelProto) -> None:
        rules = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_model_proto()
        spec = proto.normalizer_spec
        spec.precompiled_charsmap = ModelProto.FromString(
            rules
        ).normalizer_spec.precompiled_charsmap
        spec.remove_extra_whitespaces = True

    modified_path = write_modified_model(path, tmp_path, add_rules)
    texts = [*EDGE_CASE_TEXTS[1:], "ＦＵＬＬ　ｗｉｄｔｈ ㍿ ½"]
    expected = SentencePieceProcessor(modified_path).encode(texts)
    assert list(map(make_encoder(PieceModel.read(modified_path)), texts)) == expected


def test_rejects_model_without_byte_fallback(path, tmp_path):
    no_fallback_path = write_modified_model(
        path,
        tmp_path,
        lambda proto: setattr(proto.trainer_spec, "byte_fallback", False),
    )
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.read(no_fallback_path)


def test_encoding_matches_sentencepiece_and_round_trips(spark, path):
    model = PieceModel.read(path)
    processor = SentencePieceProcessor(path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000), prose(2, 50)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "ids"
    ).withColumn("ids", encode("text", model))
    assert_rows(
        docs_df.select("doc_id", "ids", decode("ids", model)),
        [(doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows],
    )
    assert_rows(
        make_documents_df(spark, [(1, None)]).select(encode("text", model)), [([],)]
    )
    assert_rows(make_documents_df(spark, []).select(encode("text", model)), [])


def test_decode_handles_null_special_and_invalid_ids(spark, path):
    model = PieceModel.read(path)
    word_id = model.ids[f"{SPACE}the"]
    lead_byte_id = model.byte_ids[0xC3]
    ids = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 99_999],
        [lead_byte_id, word_id],
    ]
    decoded_df = spark.createDataFrame(zip(ids), "ids array<int>").select(
        decode("ids", model)
    )
    assert_rows(decoded_df, zip([None, "", "the", "the" + " ⁇ " * 3, "� the"]))
