"""Remove duplicate substrings from a corpus using a depth-limited radix sort of suffixes.

Suffixes are MSD radix sorted on their first ``min_bytes`` bytes only, called their window. A
suffix is pruned as soon as its group becomes a singleton. The groups that remain at full depth
are exactly the duplicate windows, and all but the first occurrence of each are removed.

1. The leading digit is the window's *anchor* (a minimizer): the minimum hash among its substrings
   of a third of its length. Equal windows have equal anchors, as do long runs of adjacent windows.
   This pass therefore shuffles one small row per run, and prunes most of the corpus.
2. The runs of each remaining anchor are shuffled to one task, which sorts their windows by the
   actual bytes, eight per pass. Hash collisions can cost time, but never cause false positives.
3. A hot anchor is salted across several buckets. Only the first occurrence of a window in each
   bucket goes on to a final pass, which uses the whole window as its key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.functions.evaluation import bind_once
from logcells.llm.batches import (
    CHUNK_BYTES,
    group_start_mask,
    unflatten_bytes,
    flatten_bytes,
    chunk_slices,
    limit_arrow_batch_size,
    concat_ranges,
    rebatch_by_group,
)
from logcells.operators.hot_keys import salted_left_join
from logcells.storage import materialize

MIN_BYTES = 100
RUNS_PER_BUCKET = 2_000

_DIGIT_BYTES = 8
_WINDOWS_PER_RUN = 256
_SCAN_CHUNK_SIZE = 1 << 16
_EXTRACT_CHUNK_SIZE = 8 << 20
_MAX_ID = (1 << 63) - 1
_SHORT_MULTIPLIER = np.uint32(0x9E3779B1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_POSITION_SCHEMA = "owner bigint, copy int, start int"


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Add ``repeats``: the maximal duplicate byte spans (``start``, ``end``) in ``text``.

    A byte of the UTF-8 text is a duplicate if it lies in a window of ``min_bytes`` that also occurs
    under a smaller ``doc_id`` or earlier in the same text. Null and short texts have no spans.
    Rows that share an id are ordered by content, so duplicate rows are deduplicated as usual. Rows
    with a null id sort last: their text is hashed to one of the 2^32 largest ids to avoid skew.
    All columns are preserved, except that an existing ``repeats`` is replaced.
    ``runs_per_bucket`` limits how much a task sorts at a time, and doesn't affect the result.
    """
    if min_bytes < _DIGIT_BYTES:
        raise ValueError(f"min_bytes must be at least {_DIGIT_BYTES}")
    limit_arrow_batch_size(docs.sparkSession)
    fallback_id = _MAX_ID - F.shiftrightunsigned(F.xxhash64("text"), 32)
    owner = F.coalesce(F.col("doc_id").cast("bigint"), fallback_id).alias("owner")
    body = _utf8("text").alias("body")
    anchors = docs.select(owner, body).mapInArrow(
        partial(_count_anchors, min_bytes), "anchor bigint, owner bigint, runs bigint"
    )

    # Both joins below reuse this shuffle of the texts.
    other_cols = [
        docs[index] for index, name in enumerate(docs.columns) if name != "text"
    ]
    owner_window = Window.partitionBy("owner").orderBy("text", F.to_json("others"))
    texts = (
        docs.select(owner, "text", F.struct(*other_cols).alias("others"))
        .repartition("owner")
        .withColumn("copy", F.row_number().over(owner_window))
    )
    runs = (
        texts.join(_find_shared_anchors(anchors, runs_per_bucket), "owner")
        .select("owner", "copy", body, "anchors")
        .mapInArrow(
            partial(_extract_runs, min_bytes),
            f"bucket bigint, split boolean, {_POSITION_SCHEMA}, run binary",
        )
    )
    candidate_spans = (
        runs.repartition("bucket")
        .sortWithinPartitions("bucket", "owner", "copy", "start")
        .mapInArrow(
            partial(_sort_buckets, min_bytes),
            f"{_POSITION_SCHEMA}, end int, window binary",
        )
    )
    with_spans = texts.join(_resolve_duplicate_spans(candidate_spans), "owner", "left")
    row_spans = F.filter(
        F.coalesce("spans", F.array()), lambda span: span.copy == F.col("copy")
    )
    columns = [
        F.col("text") if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
        if name.lower() != "repeats"
    ]
    return with_spans.select(
        *columns, bind_once(row_spans, _merge_spans).alias("repeats")
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, without dropping any rows.

    Partially covered characters are preserved. Texts without duplicates, including nulls, are
    unchanged, and an exact duplicate of an earlier text becomes empty.
    """
    other_cols = [
        docs[index] for index, name in enumerate(docs.columns) if name != "text"
    ]
    with_repeats = find_repeats(
        docs.select("doc_id", "text", F.struct(*other_cols).alias("row")), min_bytes
    )

    def slice_whole_characters(body: Column, start: Column, end: Column) -> Column:
        return _byte_slice(
            body, _character_bound(body, start, -1), _character_bound(body, end, 1)
        )

    text = F.when(
        F.size("repeats") > 0, _concat_gaps(slice_whole_characters)
    ).otherwise(F.col("text"))
    return with_repeats.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicated_bytes() -> Column:
    """Return the exact bytes outside the :func:`find_repeats` spans; they may be invalid UTF-8."""
    return _concat_gaps(_byte_slice).cast("binary")


def _find_shared_anchors(anchors: DataFrame, runs_per_bucket: int) -> DataFrame:
    """Collect each owner's ``anchors`` that occur more than once, with their bucket counts."""
    # Only one row per batch and anchor holds a count, so only those rows need to be co-located.
    has_zero_count = F.col("runs") == 0
    total = F.sum("runs").over(
        Window.partitionBy("anchor", F.when(has_zero_count, F.col("owner")))
    )
    anchor_counts = anchors.select("anchor", "owner", total.alias("total"))
    shared = materialize(anchor_counts.filter(F.col("total") != 1), "anchors")
    num_buckets = F.ceil(F.col("total") / runs_per_bucket).alias("buckets")
    hot_anchors = (
        shared.filter(F.col("total") > runs_per_bucket)
        .select("anchor", num_buckets)
        .distinct()
    )
    anchor = F.struct("anchor", F.coalesce("buckets", F.lit(1)).alias("buckets"))
    return (
        salted_left_join(shared.drop("total"), hot_anchors, ["anchor"], "owner")
        .repartition("owner")
        .groupBy("owner")
        .agg(F.collect_list(anchor).alias("anchors"))
    )


def _resolve_duplicate_spans(candidate_spans: DataFrame) -> DataFrame:
    """Find duplicate windows across salted buckets, and collect each owner's ``spans``."""
    is_resolved = F.isnull("window")
    window_spec = Window.partitionBy("window", F.when(is_resolved, F.col("owner")))
    occurrence = F.row_number().over(window_spec.orderBy("owner", "copy", "start"))
    return (
        candidate_spans.withColumn("occurrence", occurrence)
        .filter(is_resolved | (F.col("occurrence") > 1))
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("copy", "start", "end"))).alias(
                "spans"
            )
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left.end < right.start, F.lit(True))

    first_spans = F.filter(
        spans, lambda span, index: has_gap(F.get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: has_gap(span, F.get(spans, index + 1))
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )


def _concat_gaps(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
    """Concatenate the byte ranges of ``text`` outside ``repeats``, extracted with ``slice_fn``."""

    def concat_slices(body: Column) -> Column:
        starts = F.array_prepend("repeats.end", 0)
        ends = F.array_append("repeats.start", F.octet_length(body))
        gaps = F.zip_with(
            starts, ends, lambda start, end: slice_fn(body, start, end).cast("string")
        )
        return F.array_join(gaps, "")

    return bind_once(_utf8("text"), concat_slices)


def _byte_slice(body: Column, start: Column, end: Column) -> Column:
    return F.substring(body, start + 1, end - start)


def _character_bound(body: Column, offset: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the direction of ``step``."""
    boundary = offset + 3 * step
    for distance in (2, 1, 0):
        pos = offset + distance * step
        is_continuation = F.substring(body, pos + 1, 1).between(b"\x80", b"\xbf") & (
            pos > 0
        )
        boundary = F.when(is_continuation, boundary).otherwise(pos)
    return boundary


def _utf8(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit("")).cast("binary")


class _Runs(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor recurs within the run. If not, the run's windows are all distinct.
    recurs: np.ndarray


def _count_anchors(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (anchor, owner) rows per batch. Each anchor's first row holds its run count."""
    for batch in batches:
        runs = _find_runs(*flatten_bytes(batch["body"]), min_bytes)
        order = np.argsort(runs.anchor, kind="stable")
        anchor = runs.anchor[order]
        owner = batch["owner"].to_numpy()[runs.row[order]]
        group_starts = np.flatnonzero(group_start_mask(anchor))
        counts = np.zeros(len(anchor), np.int64)
        counts[group_starts] = np.add.reduceat(1 + runs.recurs[order], group_starts)
        rows = pa.record_batch({"anchor": anchor, "owner": owner, "runs": counts})
        yield rows.filter(group_start_mask(anchor, owner))


def _extract_runs(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes and sort bucket of each run whose anchor is shared."""
    for input_batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(input_batch["body"]).to_numpy(), _EXTRACT_CHUNK_SIZE
        ):
            batch = input_batch[chunk]
            data, offsets = flatten_bytes(batch["body"])
            shared = batch["anchors"].flatten()
            runs = _find_runs(data, offsets, min_bytes)
            anchor_indices = pc.index_in(runs.anchor, shared.field("anchor"))
            # Sort the runs by anchor to improve shuffle compression.
            matched = np.flatnonzero(anchor_indices.is_valid())
            matched = matched[np.argsort(runs.anchor[matched])]
            runs = _Runs(*(column[matched] for column in runs))
            num_buckets = (
                shared.field("buckets").take(anchor_indices.take(matched)).to_numpy()
            )

            owner = batch["owner"].to_numpy()[runs.row]
            salt = _mix_hash(
                _mix_hash(owner.view(np.uint64)) + runs.start.view(np.uint64)
            ).view(np.int64)
            starts, content = offsets[runs.row] + runs.start, data.tobytes()
            spans = map(
                slice, starts.tolist(), (starts + runs.windows + min_bytes - 1).tolist()
            )
            yield pa.record_batch(
                {
                    "bucket": runs.anchor + salt % num_buckets,
                    "split": num_buckets > 1,
                    "owner": owner,
                    "copy": batch["copy"].take(runs.row),
                    "start": runs.start.astype(np.int32),
                    "run": pa.array([content[span] for span in spans], pa.binary()),
                }
            )


def _find_runs(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> _Runs:
    """Split the windows of the texts delimited by ``offsets`` into runs of bounded length."""
    num_windows = max(len(data) - min_bytes + 1, 0)
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for chunk_start in range(0, num_windows, _SCAN_CHUNK_SIZE):
        chunk_changes, chunk_anchors = _find_anchor_changes(
            data[chunk_start : chunk_start + _SCAN_CHUNK_SIZE + min_bytes - 1],
            min_bytes,
        )
        changes.append(chunk_start + chunk_changes)
        anchors.append(chunk_anchors)
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)

    stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    splits = np.sort(
        np.concatenate([changes[group_start_mask(anchors)], offsets, stops]),
        kind="stable",
    )
    splits = splits[group_start_mask(splits)]
    row = np.searchsorted(offsets, splits[:-1], side="right") - 1
    lengths = np.where(splits[:-1] < stops[row], np.diff(splits), 0)

    run_counts = -(-lengths // _WINDOWS_PER_RUN)
    start = (
        np.repeat(splits[:-1], run_counts)
        + concat_ranges(0, run_counts) * _WINDOWS_PER_RUN
    )
    end = np.minimum(np.repeat(splits[1:], run_counts), start + _WINDOWS_PER_RUN)
    row = np.repeat(row, run_counts)
    change_index = np.searchsorted(changes, start, side="right") - 1
    recurs = np.searchsorted(changes, end) - 1 > change_index
    return _Runs(row, start - offsets[row], end - start, anchors[change_index], recurs)


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    width, hashes = 1, data.astype(np.uint32)
    while width < _DIGIT_BYTES or 2 * width <= min_bytes // 3:
        hashes = (
            hashes[:-width] * _SHORT_MULTIPLIER ^ hashes[width:]
        ) * _SHORT_MULTIPLIER
        width *= 2

    min_hashes = hashes
    covered = 1
    num_substrings = min_bytes - width + 1
    while step := min(covered, num_substrings - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    # The leftmost minimizer changes when it leaves the window, or when a smaller hash enters.
    has_changed = group_start_mask(min_hashes)
    has_changed[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    changes = np.flatnonzero(has_changed)
    positions = changes + sliding_window_view(hashes, num_substrings)[changes].argmin(
        axis=1
    )
    # A 32-bit hash is enough to select a minimizer, but collides too often across the corpus.
    anchors = np.zeros(len(positions), np.uint64)
    for digit in sliding_window_view(data, width)[positions].view("<u8").T:
        anchors = _mix_hash(anchors + digit)
    return changes, anchors.view(np.int64)


def _sort_buckets(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's duplicate spans, plus one row per remaining window of salted buckets."""
    for runs, bucket in rebatch_by_group(batches, ["bucket"]):
        data, offsets = flatten_bytes(runs["run"])
        window_counts = np.diff(offsets) - min_bytes + 1
        run_ids = np.repeat(np.arange(len(runs), dtype=np.int32), window_counts)
        suffixes = concat_ranges(offsets[:-1], window_counts)
        is_duplicate = _duplicate_suffix_mask(
            data, suffixes, bucket[run_ids], min_bytes
        )
        start = (runs["start"].to_numpy() - offsets[:-1])[run_ids] + suffixes

        def build_spans(
            first: np.ndarray, last: np.ndarray, window: pa.Array
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "owner": runs["owner"].take(run_ids[first]),
                    "copy": runs["copy"].take(run_ids[first]),
                    "start": start[first].astype(np.int32),
                    "end": (start[last] + min_bytes).astype(np.int32),
                    "window": window,
                }
            )

        bounds = np.append(
            np.flatnonzero(group_start_mask(run_ids, is_duplicate)), len(run_ids)
        )
        duplicates = np.flatnonzero(is_duplicate[bounds[:-1]])
        yield build_spans(
            bounds[duplicates],
            bounds[duplicates + 1] - 1,
            pa.nulls(len(duplicates), pa.binary()),
        )

        unresolved = np.flatnonzero(np.asarray(runs["split"])[run_ids] & ~is_duplicate)
        for chunk in chunk_slices(np.full(len(unresolved), min_bytes), CHUNK_BYTES):
            indices = unresolved[chunk]
            content = sliding_window_view(data, min_bytes)[suffixes[indices]].ravel()
            yield build_spans(
                indices,
                indices,
                unflatten_bytes(content, np.arange(len(indices) + 1) * min_bytes),
            )


def _duplicate_suffix_mask(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Flag suffixes whose first ``depth`` bytes match an earlier suffix in the same group."""
    # View the eight bytes at each offset as one big-endian integer.
    strided_view = np.ndarray(
        (len(data) - _DIGIT_BYTES + 1,), ">u8", data, strides=(1,)
    )
    digits = strided_view.astype(np.uint64)
    order = suffixes.copy()
    is_first = group_start_mask(group_ids)
    for offset in [*range(0, depth - _DIGIT_BYTES, _DIGIT_BYTES), depth - _DIGIT_BYTES]:
        digit = digits[offset:][order]
        bounds = np.append(np.flatnonzero(is_first), len(order))
        mixed_groups = (
            np.searchsorted(bounds, np.flatnonzero(group_start_mask(digit) & ~is_first))
            - 1
        )
        mixed_groups = mixed_groups[group_start_mask(mixed_groups)]
        group_sizes = bounds[mixed_groups + 1] - bounds[mixed_groups]
        indices = concat_ranges(bounds[mixed_groups], group_sizes)
        sorted_indices = indices[_order_within_groups(digit[indices], group_sizes)]
        order[indices] = order[sorted_indices]
        is_first[indices] |= group_start_mask(digit[sorted_indices])

        has_match = ~(is_first & np.roll(is_first, -1))
        order = order[has_match]
        is_first = is_first[has_match]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[order] = ~is_first
    return is_duplicate[suffixes]


def _order_within_groups(digits: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Argsort each contiguous group by digit. Stable, so the earliest suffix stays first."""
    group_prefix = (
        np.repeat(np.arange(len(group_sizes), dtype=np.uint64), group_sizes) << 32
    )
    order = np.argsort(group_prefix | digits & 0xFFFFFFFF, kind="stable")
    return order[np.argsort(group_prefix | digits[order] >> 32, kind="stable")]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _MULTIPLIER
    return (product ^ product >> np.uint64(32)) * _MULTIPLIER
