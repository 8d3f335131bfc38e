"""SentencePiece encoding and decoding without a shuffle.

Texts are split into segments at boundaries that no piece can span. Every transducer path passes
through these boundaries, so each distinct segment is encoded only once per worker.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logcells.llm.batches import (
    SegmentCache,
    dictionary_encode_segments,
    flatten_bytes,
    map_texts,
)
from logcells.llm.piece_transducer import Normaliser, PieceModel, PieceTransducer

_CHUNK_BYTES = 2 << 20


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as piece ids without BOS/EOS tokens. Null or empty text gives an empty array."""
    return map_texts(text, partial(_make_encoder, model), "array<int>", _CHUNK_BYTES)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode ``ids`` to normalised text by applying the inverted transducer in the JVM.

    Control ids are skipped, null and out-of-vocabulary ids decode to the model's unknown token, and
    invalid UTF-8 bytes become U+FFFD. A null array returns null. U+2581 decodes to a space.
    """
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in model.surfaces]
    )
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")
    unknown_token = F.lit(model.surfaces[model.unknown_id].decode())
    text = F.array_join(
        F.transform(
            ids, lambda piece_id: F.coalesce(F.get(surfaces, piece_id), unknown_token)
        ),
        "",
    )
    text = F.make_valid_utf8(text)
    if model.adds_leading_space or model.squeezes_spaces:
        return F.regexp_replace(text, r"\A ", "")
    return text


def _make_encoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    normalise = Normaliser(model)
    segment_cache = SegmentCache(
        PieceTransducer(model).shortest_paths, pa.large_binary()
    )
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for byte_pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
        can_split[byte_pair] = False

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(
            pa.array(map(normalise, texts.to_pylist()), pa.string())
        )
        segments, indices, offsets = dictionary_encode_segments(
            data, offsets, can_split[data[:-1], data[1:]]
        )
        ids, id_offsets = flatten_bytes(segment_cache(segments).take(indices))
        ids = ids.view(np.int32)
        return pa.ListArray.from_arrays(
            (id_offsets[offsets] // ids.itemsize).astype(np.int32), ids
        )

    return encode_texts
