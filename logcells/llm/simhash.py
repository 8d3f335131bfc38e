"""SimHash near-duplicate detection using a byte-position index and count filtering.

Two 64-bit fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their eight
bytes. An inverted index from (position, byte) to fingerprints counts the matching bytes of each
pair; candidate pairs that reach this threshold are verified by Hamming distance.

With a single index, each posting list would hold 1/256 of all fingerprints. The index is therefore
sharded by the first bytes on which a pair can match, and each shard indexes the later positions.
Fingerprints are deduplicated before indexing, oversized shards are split into tiles, and each task
emits a spanning forest of its matches instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.llm.batches import (
    map_texts,
    chunk_slices,
    concat_ranges,
    rebatch_by_group,
)
from logcells.operators.components import connected_components, union_sets
from logcells.operators.hot_keys import salted_left_join, with_group_totals
from logcells.storage import materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLES_PER_CHUNK = 1 << 15
_MATCH_COUNTS_PER_CHUNK = 1 << 20
_TILE_KEYS = ("shard_mask", "shard_bytes", "low_block", "high_block")


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    The last two settings never affect the result. Each extra byte of ``shard_width`` makes shards
    256 times smaller and roughly doubles the shuffle size; use 3 above about 100 million documents.
    A shard with more than ``block_size`` fingerprints is split into blocks, compared pairwise.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_width: int = 2
    block_size: int = 2048

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.block_size) < 1 or self.max_distance < 0:
            raise ValueError(
                "sizes must be positive, and the distance must not be negative"
            )
        if not 0 <= self.shard_width < self.min_matches:
            raise ValueError(
                f"shard_width + max_distance must be less than {_FINGERPRINT_BYTES}"
            )

    @property
    def min_matches(self) -> int:
        """The minimum number of matching byte positions for fingerprints within ``max_distance``."""
        return _FINGERPRINT_BYTES - self.max_distance


def simhash(
    text: Column | str, shingle_words: int = SimHashSettings.shingle_words
) -> Column:
    """Compute a text's 64-bit SimHash as a bigint.

    A bit is set if it is set in the XXH64 hashes of more than half of the word shingles. Words are
    split on ASCII whitespace, and only A to Z are lowercased. Text with too few words is treated as
    a single shingle. Null or blank text returns 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast("binary").to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return map_texts(text, lambda: hash_batch, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, where edges link
    fingerprints within ``max_distance`` bits. Null and blank texts share fingerprint 0. Duplicate
    rows and rows with a null id are grouped by text like any other row. Other columns are ignored.
    """
    members = materialize(_assign_groups(docs, settings), "simhash-members")
    min_id_agg = {"component_id": (F.min, "identity.doc_id")}
    return with_group_totals(members, ["group"], "identity", min_id_agg).select(
        "identity.doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns.

    The row with the minimum id is kept, with nulls ordered last. Duplicate rows are reduced to one.
    """
    representatives = (
        _assign_groups(docs, settings)
        .groupBy("group")
        .agg(F.min("identity").alias("identity"))
    )
    row_key = _row_identity().cast(representatives.schema["identity"].dataType)
    keyed_docs = docs.select(row_key.alias("identity"), F.struct("*").alias("row"))
    window = Window.partitionBy("identity").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = keyed_docs.withColumn("copy", F.row_number().over(window)).filter(
        "copy = 1"
    )
    # Reusing the window's shuffle requires an inner join on exactly its partition key and type.
    return deduplicated.join(representatives, "identity").select("row.*")


def _row_identity() -> Column:
    """Build a sortable row key that handles null and duplicate ids."""
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("identity")


def _assign_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``identity``, ``bits`` and ``group`` (the group's minimum fingerprint)."""
    fingerprint_col = simhash("text", settings.shingle_words).alias("bits")
    fingerprints = materialize(docs.select(_row_identity(), fingerprint_col), "simhash")
    tiles = _assign_tiles(fingerprints.select("bits").distinct(), settings)
    edges = (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "bits")
        .mapInArrow(partial(_link_tiles, settings), "a bigint, b bigint")
    )
    components = connected_components(edges).select(
        F.col("node").alias("bits"), "component"
    )
    return salted_left_join(fingerprints, components, ["bits"], "identity").select(
        "identity", "bits", F.coalesce("component", "bits").alias("group")
    )


def _assign_tiles(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign tiles so that each near-duplicate pair shares one keyed by its first matching bytes."""
    width = settings.shard_width
    masks = [
        F.lit(sum(0xFF << 8 * position for position in positions)).cast("bigint")
        for positions in combinations(range(settings.max_distance + width), width)
    ]
    sharded = fingerprints.select(
        "bits", F.explode(F.array(*masks)).alias("shard_mask")
    ).withColumn("shard_bytes", F.col("bits").bitwiseAND(F.col("shard_mask")))
    with_sizes = with_group_totals(
        sharded, _TILE_KEYS[:2], "bits", {"size": (F.sum, F.lit(1))}
    )
    num_blocks = F.ceil(F.col("size") / settings.block_size)
    block_id = F.pmod(F.xxhash64("bits"), num_blocks)
    return (
        with_sizes.withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .filter((num_blocks == 1) | (block_id != F.col("other")))
        .withColumns(
            {
                "low_block": F.least(block_id, "other"),
                "high_block": F.greatest(block_id, "other"),
            }
        )
        .select(*_TILE_KEYS, "bits")
    )


def _link_tiles(
    settings: SimHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tile_ids in rebatch_by_group(batches, _TILE_KEYS):
        fingerprints = batch["bits"].to_numpy()
        roots = np.arange(len(fingerprints))
        for a, b, match_counts in _count_matching_bytes(
            tile_ids, fingerprints, batch["shard_mask"].to_numpy()
        ):
            is_candidate = settings.shard_width + match_counts >= settings.min_matches
            a, b = a[is_candidate], b[is_candidate]
            hamming_distance = np.bitwise_count(
                (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
            )
            is_near_duplicate = hamming_distance <= settings.max_distance
            roots = union_sets(roots, a[is_near_duplicate], b[is_near_duplicate])
        is_non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots][is_non_root]}
        )


def _count_matching_bytes(
    tile_ids: np.ndarray, fingerprints: np.ndarray, shard_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs within each tile and their count of matching bytes after the shard bytes."""
    shifts = 8 * np.arange(_FINGERPRINT_BYTES)
    row_idx, position = np.nonzero(shard_mask[:, None] >> shifts == 0)
    keys = (tile_ids[row_idx] * _FINGERPRINT_BYTES + position) << 8 | fingerprints[
        row_idx
    ] >> shifts[position] & 0xFF

    sort_order = np.argsort(keys, kind="stable")
    postings = row_idx[sort_order]
    scan_starts = np.argsort(sort_order) + 1
    scan_lengths = np.searchsorted(keys[sort_order], keys, side="right") - scan_starts

    for probe_rows in chunk_slices(
        np.bincount(row_idx, scan_lengths).astype(np.int64), _MATCH_COUNTS_PER_CHUNK
    ):
        chunk = slice(*np.searchsorted(row_idx, [probe_rows.start, probe_rows.stop]))
        matched_rows = postings[concat_ranges(scan_starts[chunk], scan_lengths[chunk])]
        pairs, match_counts = np.unique(
            np.repeat(row_idx[chunk], scan_lengths[chunk]) << 32 | matched_rows,
            return_counts=True,
        )
        yield pairs >> 32, pairs & 0xFFFFFFFF, match_counts


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(len(chunk), -1)
            .sum(0, np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return np.packbits(bit_votes > 0).tobytes()
