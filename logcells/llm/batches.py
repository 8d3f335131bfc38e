"""Process Arrow batches with NumPy and Python code in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_MAX_CACHE_BYTES = 48 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless the user has set a limit.

    Each task holds several off-heap copies of a batch. Spark reads the limit at query execution
    time, so it has to stay set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to arrays of whole texts cleaned by :func:`sanitize_text`.

    ``mapper_factory`` creates the function once per Python worker, so it can hold lookup tables
    and caches.
    """
    spark = SparkSession.active()
    limit_arrow_batch_size(spark)
    # A worker reuses its copy of a broadcast variable across tasks until it is assigned other work.
    mapper_cache = spark.sparkContext.broadcast([])

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if not mapper_cache.value:
                mapper_cache.value.append(mapper_factory())
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes):
                yield mapper_cache.value[0](texts[chunk])

    return F.arrow_udf(map_batches, result_type)(sanitize_text(text))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices, each totalling less than ``limit`` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(group_start_mask(offsets // limit)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans multiple batches.

    Yields each batch with its rows' zero-based group ids. Groups must be of bounded size.
    """
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        group_ids = (
            np.cumsum(group_start_mask(*(batch[key].to_numpy() for key in keys))) - 1
        )
        if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
            yield batch[:last_group_start], group_ids[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = np.cumsum(counts, dtype=np.int64) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts flattened by :func:`flatten_bytes` into segments and dictionary-encode them.

    ``split_mask`` marks the bytes to split after, with one entry for every byte except the last.
    Returns the distinct segments, the dictionary indices, and the texts' offsets into the indices.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    encoded = (
        unflatten_bytes(data, segment_offsets).view(pa.string()).dictionary_encode()
    )
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(segment_offsets, offsets),
    )


class SegmentCache:
    """Arrow-backed cache of results for many short strings, using a quarter of a dict's memory.

    ``compute`` returns the results for a sorted list of strings. When the cache is full, all
    entries except those in the latest request are evicted.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._known = pa.schema(
            {"text": pa.string(), "result": result_type}
        ).empty_table()

    def __call__(self, unique_texts: pa.Array) -> pa.Array:
        cache = self._known
        hits = cache.filter(pc.is_in(cache["text"], unique_texts)).combine_chunks()
        misses = unique_texts.filter(
            pc.invert(pc.is_in(unique_texts, hits["text"]))
        ).sort()
        results = self._compute(misses.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.table([misses, list(results)], schema=cache.schema)
        self._known = pa.concat_tables(
            [cache if cache.nbytes < _MAX_CACHE_BYTES else hits, new_entries]
        )
        entries = pa.concat_tables([hits, new_entries])
        return (
            entries["result"]
            .combine_chunks()
            .take(pc.index_in(unique_texts, entries["text"]))
        )


class BoundedCache(dict):
    """Memoize a single-argument function, clearing the cache before it exceeds ``max_size``."""

    def __init__(self, compute: Callable, max_size: int = 200_000) -> None:
        super().__init__()
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value
