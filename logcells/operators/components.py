"""Connected components by randomised contraction.

Each iteration splits every batch of edges into local components, each labelled by its lowest-hash
node. Local components that share a node are joined by an edge, and these edges form the next
iteration's graph. Nodes that label no component are dropped. This shrinks even a long chain by a
constant fraction on average, so the number of iterations is logarithmic in the graph's size. A
high-degree node is shuffled once per batch rather than once per edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcells.operators.hot_keys import salted_left_join, with_group_totals
from logcells.storage import materialize, read_parquet, scratch_folder, scratch_scope

LINKS_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = LINKS_PER_BATCH
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member) and ``component_size``.

    ``edges`` must have non-null columns ``a`` and ``b``, both strings or both numeric; isolated
    nodes need a self-loop. ``edges_per_batch`` bounds task memory and doesn't affect the result.
    Every iteration is materialised to shared scratch storage, so losing an executor only requires
    recomputing part of one iteration.
    """
    spark = edges.sparkSession
    path = f"{scratch_folder(spark, 'components')}/roots"
    with scratch_scope():
        roots = _find_roots(edges, edges_per_batch)
        roots.write.parquet(path)
    aggs = {"component": (F.min, "node"), "component_size": (F.sum, F.lit(1))}
    labelled = with_group_totals(
        read_parquet(spark, [path], roots.schema), ["root"], "node", aggs
    )
    return labelled.select("node", *aggs)


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run an in-memory union-find over the edges from ``a`` to ``b``.

    ``roots`` and the result map each index to its set's lowest member. Initialise with ``arange``.
    """
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_roots(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    """Map each node to the ``root`` node that its component contracts to."""
    is_target = F.col("piece") == F.col("target")
    merges = []
    while not merges or not edges.isEmpty():
        components = (
            _find_local_components(edges, len(merges), edges_per_batch)
            .repartition("node")
            .distinct()
        )
        target = F.min("piece").over(Window.partitionBy("node"))
        components = materialize(components.withColumn("target", target), "pieces")
        merges.append(components.filter(is_target).select("node", "target"))
        edges = components.filter(~is_target).select(
            F.col("piece").alias("a"), F.col("target").alias("b")
        )

    roots = merges.pop().withColumnRenamed("target", "root")
    for merge in reversed(merges):
        merged = salted_left_join(
            merge, roots.withColumnRenamed("node", "target"), ["target"], "node"
        )
        roots = merged.select("node", F.coalesce("root", "target").alias("root"))
    return roots


def _find_local_components(
    edges: DataFrame, seed: int, edges_per_batch: int
) -> DataFrame:
    """Label each ``node`` with its local component (``piece``) in each batch of edges."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.concat_tables([buffer, pa.table(batch)])
                if buffer
                else pa.table(batch)
            )
            while len(buffer) >= edges_per_batch:
                yield _label_local_components(buffer[:edges_per_batch])
                buffer = buffer[edges_per_batch:]
        if buffer:
            yield _label_local_components(buffer)

    node_type = edges.schema["a"].dataType.simpleString()
    hashes = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_hash") for endpoint in "ab"
    ]
    # Sort so that batches are deterministic across task retries.
    sorted_edges = (
        edges.select("a", "b").sortWithinPartitions("b", "a").select("*", *hashes)
    )
    return sorted_edges.mapInArrow(
        label_batches, f"node {node_type}, piece {node_type}"
    )


def _label_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    hash_order = np.argsort(
        np.concatenate([edges["a_hash"], edges["b_hash"]]), kind="stable"
    )
    encoded = endpoints.take(hash_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[hash_order] = encoded.indices
    nodes = encoded.dictionary
    roots = union_sets(np.arange(len(nodes)), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "piece": nodes.take(roots)})
