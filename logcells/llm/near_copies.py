"""Find near-duplicates in a bounded sample of labelled texts using MinHash.

Even a few missed duplicates can bias a model, so matching is more permissive than with SimHash.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcells.llm.batches import group_start_mask, map_texts
from logcells.operators.components import union_sets

_SHINGLE_WORDS = 3
_SHINGLES_PER_CHUNK = 1 << 12
_BANDS = 16
_MIN_SIMILARITY = 0.7
_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(bytes([i])) | 1 for i in range(64)], np.uint32
)


def group_examples(sample: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the distinct (``text``, ``label``) rows with an ``example`` id.

    Texts with the same label that share about 70% of their word trigrams are grouped transitively,
    given one id and flagged ``has_copies``. Only a 256-byte signature of each text is collected.
    """
    keyed = sample.withColumn("draw", F.xxhash64("text", "label"))
    signature = map_texts("text", lambda: _signatures, "binary").alias("signature")
    rows = (
        keyed.select("draw", "label", signature).orderBy("draw").limit(limit).collect()
    )
    labels = np.array([row.label for row in rows], np.uint32)
    signatures = np.frombuffer(b"".join(row.signature for row in rows), np.uint32)
    signatures = signatures.reshape(-1, len(_MULTIPLIERS))

    roots = np.arange(len(rows))
    for band in np.split(signatures.T, _BANDS):
        order = np.lexsort([*band, labels])
        is_bucket_start = group_start_mask(*band[:, order], labels[order])
        representatives = order[is_bucket_start][np.cumsum(is_bucket_start) - 1]
        is_similar = (signatures[order] == signatures[representatives]).mean(
            1
        ) >= _MIN_SIMILARITY
        roots = union_sets(roots, order[is_similar], representatives[is_similar])

    row_hashes = pa.array([row.draw for row in rows], pa.int64())
    groups = pa.table(
        {
            "draw": row_hashes,
            "example": roots,
            "has_copies": np.bincount(roots)[roots] > 1,
        }
    )
    return keyed.join(
        F.broadcast(sample.sparkSession.createDataFrame(groups)), "draw"
    ).drop("draw")


def _signatures(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_signature(text) for text in texts.cast("binary").to_pylist()], pa.binary()
    )


def _signature(text: bytes) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))
    )
    hashes = map(xxhash.xxh32_intdigest, map(b" ".join, shingles))
    min_hashes = np.full(len(_MULTIPLIERS), np.iinfo(np.uint32).max, np.uint32)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint32)):
        min_hashes = np.minimum(min_hashes, (_MULTIPLIERS[:, None] * chunk).min(1))
    return min_hashes.tobytes()
