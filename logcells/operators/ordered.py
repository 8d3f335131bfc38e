"""Skew-resistant running totals, lag/lead values and row numbers.

A window sends all rows of a key to one task, which stalls a job when the data is skewed. Here hot
keys are split into slices at boundaries sampled from their sort order. Each slice is scanned by
its own task, and a summary of one row per slice carries totals and lag/lead values across the
boundaries. The sample only affects load balancing: any boundaries give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logcells.functions.search import with_range_index
from logcells.operators.shares import estimate_tasks_for_cells

SLICE_COLUMN = "slice_no"

# The slice number for groups that contain no boundary.
_UNSLICED = -1

# Slices are hash-partitioned, so an even distribution needs several per task. The slice limit caps
# the sample at about 400,000 rows, regardless of input size.
_SLICES_PER_PARTITION = 7
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add each row's slice number; if ``keys`` is empty, all rows form one group.

    Eagerly counts and samples ``df``, so expensive input should be materialized first. The slice
    depends only on the row's ``keys``, which must not be null, and ``order_by``, so it is stable
    across task retries. Pass ``row_count``, if known, to skip the count.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = df.count() if row_count is None else row_count
    partitions = max(
        partitions, estimate_tasks_for_cells(df.sparkSession, row_count) or 1
    )
    slice_count = min(_SLICES_PER_PARTITION * partitions, _MAX_SLICES)
    sort_key = F.struct(*keys, *order_by)
    fraction = min(1.0, slice_count * _SAMPLES_PER_SLICE / max(row_count, 1))
    sample = df.select(sort_key.alias("place")).sample(fraction, seed=0)
    boundaries = F.filter(
        F.sort_array(F.collect_list("place")),
        lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
    )
    boundary = F.col("cut")
    boundary_to_group = dict(
        sample.agg(boundaries.alias("cuts"))
        .select(F.explode("cuts").alias("cut"))
        .select(
            F.to_json(boundary, _MICROSECOND_TIMESTAMP_OPTIONS),
            _group_hash([boundary[key] for key in keys]),
        )
        .collect()
    )
    if not boundary_to_group:
        return df.withColumn(SLICE_COLUMN, F.lit(_UNSLICED))
    boundaries_type = ArrayType(sample.schema["place"].dataType)

    def parse_boundaries(json_values: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_values)}]"),
            boundaries_type,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )

    # A SQL string sends the list to the JVM in one call; ``isin`` makes several per element.
    is_sliced = F.expr(
        f"_group IN ({', '.join(map(str, set(boundary_to_group.values())))})"
    )
    hashed = df.withColumn("_group", _group_hash([F.col(key) for key in keys]))
    indexed = with_range_index(
        hashed,
        SLICE_COLUMN,
        F.when(is_sliced, sort_key),
        list(boundary_to_group),
        parse_boundaries,
    )
    return indexed.withColumn(
        SLICE_COLUMN, F.when(is_sliced, F.col(SLICE_COLUMN)).otherwise(_UNSLICED)
    ).drop("_group")


def scan_in_order(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted by ``order_by``.

    ``sliced`` is the output of :func:`with_slices`, optionally filtered or aggregated. ``order_by``
    must start with the columns it was sliced by. Each mapping goes from a new column to its input:

    * ``sums``: the running total of a non-null expression, including the current row;
    * ``previous``: the nearest non-null value of a column before the row;
    * ``following``: the nearest non-null value of a column after the row.
    """
    sums = sums or {}
    lag_lead_specs = [
        *((name, column, "lag", F.max_by) for name, column in (previous or {}).items()),
        *(
            (name, column, "lead", F.min_by)
            for name, column in (following or {}).items()
        ),
    ]
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    summary_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    local_cols = {}
    summary_aggs = []
    carry_cols = {}
    output_cols = {}

    for name, amount in sums.items():
        carry = f"{name}_carry"
        local_cols[name] = F.sum(amount).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        summary_aggs.append(F.sum(amount).alias(carry))
        carry_cols[carry] = F.sum(carry).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        output_cols[name] = F.col(name) + F.coalesce(carry, F.lit(0))
    for name, column, window_func, agg_func in lag_lead_specs:
        carry = f"{name}_carry"
        local_cols[name] = F.expr(f"{window_func}(`{column}`) IGNORE NULLS").over(
            slice_window
        )
        sort_key = F.when(F.isnotnull(column), F.struct(*order_by))
        summary_aggs.append(agg_func(column, sort_key).alias(carry))
        carry_cols[carry] = F.expr(f"{window_func}(`{carry}`) IGNORE NULLS").over(
            summary_window
        )
        output_cols[name] = F.coalesce(name, carry)

    summaries = (
        sliced.filter(F.col(SLICE_COLUMN) != _UNSLICED)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*summary_aggs)
    )
    carries = summaries.withColumns(carry_cols)
    scanned = sliced.withColumns(local_cols).join(
        carries, [*keys, SLICE_COLUMN], "left"
    )
    return scanned.withColumns(output_cols).drop(*carry_cols)


def number_in_order(
    df: DataFrame, order_by: Sequence[str], number: str, rank: str
) -> DataFrame:
    """Number distinct rows from 1 by ``order_by``, and dense-rank them by its first column.

    ``number`` and ``rank`` name the two output columns. Reads ``df`` several times.
    """
    row_count = df.count()
    sliced = with_slices(df, [], order_by, row_count)
    rank_key = order_by[0]
    summary_window = Window.orderBy(SLICE_COLUMN)
    continues_rank = (
        F.col("first").eqNullSafe(F.lag("last").over(summary_window)).cast("bigint")
    )
    offsets = (
        sliced.groupBy(SLICE_COLUMN, rank_key)
        .count()
        .groupBy(SLICE_COLUMN)
        .agg(
            F.sum("count").alias("size"),
            F.count("*").alias("ranks"),
            F.min(rank_key).alias("first"),
            F.max(rank_key).alias("last"),
        )
        .withColumn("new_ranks", F.col("ranks") - continues_rank)
        .select(
            SLICE_COLUMN,
            (F.sum("size").over(summary_window) - F.col("size")).alias("number_offset"),
            (F.sum("new_ranks").over(summary_window) - F.col("ranks")).alias(
                "rank_offset"
            ),
        )
    )
    if task_count := estimate_tasks_for_cells(df.sparkSession, row_count):
        sliced = sliced.repartition(task_count, SLICE_COLUMN)
    slice_window = Window.partitionBy(SLICE_COLUMN)
    return (
        sliced.withColumn(number, F.row_number().over(slice_window.orderBy(*order_by)))
        .withColumn(rank, F.dense_rank().over(slice_window.orderBy(rank_key)))
        .join(offsets, SLICE_COLUMN, "left")
        .select(
            (F.col(number) + F.col("number_offset")).alias(number),
            (F.col(rank) + F.col("rank_offset")).alias(rank),
            *df.columns,
        )
    )


def _group_hash(keys: Sequence[Column]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
