"""Exact near-duplicate embedding detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each
other, as do their projections onto any orthonormal axes. Vectors are sorted by their cell in a grid
of width epsilon over the leading principal axes. Two intervals of that order are joined by
recursive splitting, and pruned as soon as their bounding boxes are more than epsilon apart.

The upper recursion levels run as Spark joins on bounding boxes. Each pair of ``block_size`` blocks
is then processed within a task, which emits link counts and a spanning forest instead of pairs.
Identical vectors are deduplicated first. Pruning is data dependent and weak if no axis dominates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.llm.batches import chunk_slices, rebatch_by_group
from logcells.llm.corpus import bounded_sample
from logcells.operators.components import connected_components, union_sets
from logcells.operators.hot_keys import salted_left_join, with_group_totals
from logcells.operators.ordered import scan_in_order, with_slices
from logcells.storage import materialize

# Added to epsilon so that rounding errors never prune a valid bounding box.
_TOLERANCE = 1e-7
_SPLIT_BITS = 4
_LEAF_VECTORS = 512
_ELEMENTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class GridJoinSettings:
    """Grid join settings. Only ``min_cosine`` affects the result; the rest control partitioning.

    The ``grid_axes`` principal axes are estimated from a sample of at most ``axis_sample`` vectors.
    """

    min_cosine: float = 0.9
    grid_axes: int = 8
    axis_sample: int = 4_096
    block_size: int = 4_096

    def __post_init__(self) -> None:
        if (
            abs(self.min_cosine) > 1
            or min(self.grid_axes, self.axis_sample, self.block_size) < 1
        ):
            raise ValueError(
                "min_cosine must be from -1 to 1, and sizes must be positive"
            )

    @property
    def epsilon(self) -> float:
        return sqrt(2 - 2 * self.min_cosine) + _TOLERANCE


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: GridJoinSettings = GridJoinSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are linked if the double-precision cosine similarity of their ``embedding`` is at least
    ``min_cosine``. Each connected component is labelled with its minimum id, and rows with that id
    are kept. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked; nor are vectors of different lengths. Duplicate rows are linked to each other. Rows with
    a null id are linked as usual but never kept. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("embedding")
    )
    distinct = rows.filter(F.isnotnull("embedding")).groupBy("embedding")
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )

    ordered = materialize(
        _with_grid_order(materialize(distinct, "vectors"), settings), "grid-order"
    )
    pair_blocks = _find_candidate_block_pairs(ordered, settings).withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    linked = materialize(
        pair_blocks.join(ordered.drop("least_id"), "block")
        .repartition("left", "right")
        .sortWithinPartitions("left", "right", "node")
        .mapInArrow(
            partial(_join_blocks, settings), "node bigint, root bigint, links bigint"
        ),
        "vector-links",
    )

    forest_edges = linked.select(F.col("node").alias("a"), F.col("root").alias("b"))
    components = (
        ordered.select("node", "least_id")
        .join(connected_components(forest_edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = with_group_totals(
        components, ["component"], "node", {"least": (F.min, "least_id")}
    )
    embedding_stats = (
        ordered.join(min_ids.select("node", "least"), "node")
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "embedding",
            "least",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return salted_left_join(rows, embedding_stats, ["embedding"], "vec_id").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _with_grid_order(distinct: DataFrame, settings: GridJoinSettings) -> DataFrame:
    """Add each vector's projection (``point``), rank in grid order (``node``) and ``block``."""
    sample = bounded_sample(
        distinct.select("embedding"), settings.axis_sample
    ).toArrow()
    axes = _principal_axes(
        _to_unit_matrix(sample["embedding"].combine_chunks()), settings.grid_axes
    )

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(
                pc.list_value_length(batch).to_numpy(), _ELEMENTS_PER_CHUNK
            ):
                unit_vectors = _to_unit_matrix(batch[chunk])[:, : len(axes)]
                points = pa.FixedSizeListArray.from_arrays(
                    (unit_vectors @ axes[: unit_vectors.shape[1]]).ravel(),
                    settings.grid_axes,
                )
                yield points.cast(pa.list_(pa.float64()))

    cell = F.transform("point", lambda x: F.floor(x / settings.epsilon))
    grid = distinct.withColumn(
        "point", F.arrow_udf(project, "array<double>")("embedding")
    )
    grid = materialize(
        grid.withColumns({"cell": cell, "tie": F.xxhash64("embedding")}), "grid"
    )
    sort_keys = ["cell", "tie"]
    ranked = scan_in_order(
        with_slices(grid, [], sort_keys), [], sort_keys, sums={"node": F.lit(1)}
    )
    block = F.call_function("div", F.col("node") - 1, F.lit(settings.block_size))
    return ranked.select("node", block.alias("block"), "point", *distinct.columns)


def _principal_axes(unit_vectors: np.ndarray, num_axes: int) -> np.ndarray:
    """Return orthonormal columns by decreasing variance, zero-padded if there are too few."""
    axes = np.zeros((unit_vectors.shape[1], num_axes))
    if len(unit_vectors):
        leading = np.linalg.svd(
            unit_vectors - unit_vectors.mean(0), full_matrices=False
        ).Vh[:num_axes]
        axes[:, : len(leading)] = leading.T
    return axes


def _find_candidate_block_pairs(
    ordered: DataFrame, settings: GridJoinSettings
) -> DataFrame:
    """Return the block pairs (``left``, ``right``) whose bounding boxes are within epsilon."""
    axes = range(settings.grid_axes)

    def aggregate_bounds(low_col: str, high_col: str) -> list[Column]:
        lower_bounds = F.array(*(F.min(F.col(low_col)[axis]) for axis in axes))
        upper_bounds = F.array(*(F.max(F.col(high_col)[axis]) for axis in axes))
        return [lower_bounds.alias("low"), upper_bounds.alias("high")]

    def axis_distance(axis: int) -> Column:
        a, b = F.col("left_box"), F.col("right_box")
        return F.greatest(
            a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0)
        )

    blocks = materialize(
        ordered.groupBy("block").agg(*aggregate_bounds("point", "point")), "boxes"
    )
    within_epsilon = (
        sum(axis_distance(axis) ** 2 for axis in axes) <= settings.epsilon**2
    )
    pairs = ordered.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    for shift in reversed(range(0, blocks.count().bit_length(), _SPLIT_BITS)):
        for side in ("left", "right"):
            intervals = blocks.groupBy(F.shiftright("block", shift).alias(side))
            boxes = intervals.agg(
                F.struct(*aggregate_bounds("low", "high")).alias(f"{side}_box")
            )
            first_child = F.shiftleft(side, _SPLIT_BITS)
            children = F.sequence(first_child, first_child + (1 << _SPLIT_BITS) - 1)
            pairs = pairs.withColumn(side, F.explode(children)).join(boxes, side)
        pairs = pairs.filter((F.col("left") <= F.col("right")) & within_epsilon).select(
            "left", "right"
        )
    return pairs


def _join_blocks(
    settings: GridJoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, pair_ids in rebatch_by_group(batches, ["left", "right"]):
        bounds = np.searchsorted(pair_ids, np.arange(pair_ids[-1] + 2))
        for start, stop in zip(bounds, bounds[1:]):
            yield _join_pair(rows[start:stop], settings)


def _join_pair(rows: pa.RecordBatch, settings: GridJoinSettings) -> pa.RecordBatch:
    """Return the linked vectors of one or two blocks with their ``links`` count and ``root``."""
    unit_vectors = _to_unit_matrix(rows["embedding"])
    copies = rows["copies"].to_numpy()
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    points = rows["point"].flatten().to_numpy().reshape(len(rows), -1)
    left_size = int(
        np.count_nonzero(rows["block"].to_numpy() == rows["left"].to_numpy())
    )
    left_block = slice(0, left_size)
    right_block = slice(left_size % len(rows), len(rows))

    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right in find_candidate_intervals(
        points, left_block, right_block, settings.epsilon
    ):
        is_linked = unit_vectors[left] @ unit_vectors[right].T >= settings.min_cosine
        a, b = np.divmod(np.flatnonzero(is_linked), is_linked.shape[1])
        a, b = a + left.start, b + right.start
        is_valid_pair = (a < b) & (lengths[a] == lengths[b])
        a, b = a[is_valid_pair], b[is_valid_pair]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_sets(roots, a, b)
    result = pa.record_batch(
        {"node": rows["node"], "root": rows["node"].take(roots), "links": link_counts}
    )
    return result.filter(link_counts > 0)


def find_candidate_intervals(
    points: np.ndarray,
    left: slice,
    right: slice,
    epsilon: float,
    leaf_size: int = _LEAF_VECTORS,
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs that may hold a ``left`` point near a later ``right`` point."""
    a, b = points[left], points[right]
    gaps = np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)).clip(0)
    if left.start >= right.stop or gaps @ gaps > epsilon**2:
        return
    if max(len(a), len(b)) <= leaf_size:
        yield left, right
    elif len(a) >= len(b):
        for half in _split_interval(left):
            yield from find_candidate_intervals(points, half, right, epsilon, leaf_size)
    else:
        for half in _split_interval(right):
            yield from find_candidate_intervals(points, left, half, epsilon, leaf_size)


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _to_unit_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert valid embeddings to a matrix of L2-normalized, zero-padded rows."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Prescaling by a power of two is exact and avoids overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
