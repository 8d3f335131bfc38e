"""Approximate metrics for planning and monitoring, each with a stated error bound."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.functions.text import not_empty
from logcells.operators import ad_records, json_logs, log_cells
from logcells.operators.ordered import scan_in_order, with_slices
from logcells.storage import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% bound is six standard errors.
_SKETCH_BITS = 14

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def sort_boundaries(lines: DataFrame, num_ranges: int = 100) -> DataFrame:
    """Return the row keys that split JSON log cells into sorted ranges of equal size.

    Cells are counted per line without being generated, so only one weight per row key is shuffled.
    This is cheap enough to skip sampling: a boundary's error is at most its own key's cell count.
    """
    cells = F.col("cells")
    weights = (
        json_logs.parse_events(lines)
        .groupBy("row_key")
        .agg(F.sum(log_cells.cell_count()).alias("cells"))
    )
    weights = materialize(weights.filter(cells > 0), "row-weights")
    total_cells = weights.agg(F.sum(cells)).first()[0] or 1

    def count_full_ranges(count: Column) -> Column:
        return F.call_function("div", count * num_ranges, F.lit(total_cells)).cast(
            "int"
        )

    order_by = ["row_key"]
    first_boundary = count_full_ranges(F.col("so_far") - cells) + 1
    last_boundary = F.least(count_full_ranges(F.col("so_far")), F.lit(num_ranges - 1))
    return (
        scan_in_order(
            with_slices(weights, [], order_by), [], order_by, sums={"so_far": cells}
        )
        .filter(first_boundary <= last_boundary)
        .select(
            F.explode(F.sequence(first_boundary, last_boundary)).alias("boundary_no"),
            F.col("row_key").alias("boundary_key"),
        )
    )


def hot_row_keys(
    writes: DataFrame, support: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find row keys that receive at least a ``support`` fraction of writes, using lossy counting.

    Each batch emits only keys whose frequency in that batch exceeds ``error``, so the long tail is
    never shuffled. Counts are underestimated by at most ``error`` times the total writes. Every
    key that reaches ``support`` is reported, and none below ``support - error``.
    """
    if not 0 <= error < support:
        raise ValueError("error must be at least 0 and less than share")

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = pc.value_counts(batch["row_key"]).flatten()
            is_frequent = pc.greater(counts, error * batch.num_rows)
            yield pa.record_batch({"row_key": keys, "writes": counts}).filter(
                is_frequent
            )
            # A sentinel row with a null key holds the exact total.
            yield pa.record_batch(
                {"row_key": pa.nulls(1, keys.type), "writes": [batch.num_rows]}
            )

    counts = (
        writes.select("row_key")
        .filter(F.isnotnull("row_key"))
        .mapInArrow(count_frequent_keys, "row_key string, writes bigint")
        .groupBy("row_key")
        .agg(F.sum("writes").alias("est_writes"))
    )
    # At most this many keys can meet the threshold, and the sentinel row has the highest count.
    top_keys = counts.orderBy(F.desc("est_writes")).limit(
        int(1 / (support - error)) + 2
    )
    return top_keys.withColumn(
        "total_writes", F.max("est_writes").over(Window.partitionBy())
    ).filter(
        F.isnotnull("row_key")
        & (F.col("est_writes") >= (support - error) * F.col("total_writes"))
    )


def qualifier_profile(versions: DataFrame) -> DataFrame:
    """Profile version counts, approximate cardinality and value sizes per qualifier in one pass."""

    def estimate_distinct(col_name: str) -> Column:
        # Hash first, because HLL sketches ignore empty strings.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(col_name), _SKETCH_BITS)
        )

    value_bytes = F.octet_length("cell_value").cast("bigint")
    percentiles = F.percentile_approx(value_bytes, [0.5, 0.99], _PERCENTILE_ACCURACY)
    return versions.groupBy("qualifier").agg(
        F.count("*").alias("version_count"),
        F.max(value_bytes).alias("max_bytes"),
        estimate_distinct("row_key").alias("est_rows"),
        estimate_distinct("cell_value").alias("est_values"),
        percentiles[0].alias("p50_bytes"),
        percentiles[1].alias("p99_bytes"),
    )


def ad_reach(records: DataFrame) -> DataFrame:
    """Return impressions and estimated daily and trailing 7-day reach per advertiser and day.

    Weekly reach merges seven daily sketches, so each impression is read only once.
    """
    is_impression = F.col("event_type") == "show"
    week = (
        Window.partitionBy("advertiser")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-6, 0)
    )
    return (
        ad_records.with_event_time(records)
        .filter(
            is_impression & not_empty(F.col("uid")) & not_empty(F.col("advertiser"))
        )
        .select("ad_event_id", "advertiser", "uid", "event_time")
        .distinct()
        .groupBy("advertiser", F.col("event_time").cast("date").alias("event_day"))
        .agg(
            F.count("*").alias("show_count"),
            F.hll_sketch_agg("uid", _SKETCH_BITS).alias("users"),
        )
        .select(
            "advertiser",
            "event_day",
            "show_count",
            F.hll_sketch_estimate("users").alias("day_reach"),
            F.hll_sketch_estimate(F.hll_union_agg("users").over(week)).alias(
                "week_reach"
            ),
        )
    )
