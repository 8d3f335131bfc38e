"""Interleave sources according to target weights using Pfair scheduling in pure Spark SQL.

Each source is shuffled and split into blocks. For a source with share ``w``, block ``j`` is released
at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the
released block with the earliest deadline, so every source always stays less than one block from its
target share (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996).

With a mapping of integer weights, the schedule repeats with a period equal to their sum. Only one
period is scheduled slot by slot; each block's slot is then derived arithmetically. A weights table
needs no period and supports fractional weights and any number of sources; see :mod:`.timetable`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcells.functions.evaluation import bind_once
from logcells.llm.timetable import deadline, div, release, build_schedule
from logcells.storage import materialize

MAX_PERIOD = 20_000

# Buckets are hash partitioned, so several per partition are needed to avoid skew.
_BUCKETS_PER_PARTITION = 4
_WEIGHT_DECIMALS = 12


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute weights that downsample large sources in proportion to ``size ** exponent``.

    Every ``source``, however small, gets a ``weight``: its unrounded target document count, capped
    at its actual count. Rows with a null source are treated as one additional source.
    """
    sizes = materialize(docs.groupBy("source").count(), "source-sizes")
    size = F.col("count")
    total, tempered_total = sizes.agg(
        F.sum(size), F.sum(_to_decimal(size**exponent))
    ).first()
    target = _to_decimal(size**exponent).cast("double") * float(
        total / tempered_total if total else 0
    )
    # Prevent rounding errors from downsampling a source that should be kept in full.
    weight = F.when(target < size * (1 - 1e-14), target).otherwise(size)
    return sizes.select("source", weight.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    block_size: int = 1,
    size: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return every row of ``docs`` with its position in the mixing schedule.

    ``weights`` maps each ``source`` to its blocks per period; the None key pools all unlisted
    sources, including null. It can also be a table of ``source`` and ``weight``, read to twelve
    decimal places, in which null is a regular source. Sources without rows are skipped, and the
    rest keep their proportions. A block holds ``block_size`` rows, or the rows that start within
    that many units of ``size``, such as tokens; a null or non-positive size counts as 1. Duplicate
    rows are scheduled like any other row.

    Adds or replaces ``target_share``, ``block``, ``release``, ``deadline`` and ``slot``, which are
    null for sources without weight, and ``selected``. The mix ends at the first slot whose source
    is exhausted, since the target shares can't be met beyond it; later rows are not selected.
    """
    scheduled = _assign_slots(docs, weights, block_size, size, seed)
    added_cols = [name for name in scheduled.columns if name not in ("row", "offset")]
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return scheduled.select(*input_cols, *added_cols)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    block_size: int = 1,
    size: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_sources`, unchanged and ordered by slot."""
    scheduled = _assign_slots(docs, weights, block_size, size, seed, with_surplus=False)
    return scheduled.filter("selected").orderBy("slot", "offset").select("row.*")


def _assign_slots(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    block_size: int,
    size: Column | str | None,
    seed: int,
    with_surplus: bool = True,
) -> DataFrame:
    """Assign rows to slots. Unless ``with_surplus`` is set, unselected rows may get a null slot."""
    is_table = isinstance(weights, DataFrame)
    min_weight = (
        weights.agg(F.min("weight")).first()[0]
        if is_table
        else min([0, *weights.values()])
    )
    if block_size < 1 or (min_weight or 0) < 0:
        raise ValueError(
            "block_size must be positive, and weights must not be negative"
        )
    rows = _assign_buckets(docs, size, seed)
    if is_table:
        return _assign_slots_by_table(rows, weights, block_size, with_surplus)
    return _assign_slots_by_period(rows, weights, block_size)


def _assign_slots_by_table(
    rows: DataFrame, weights: DataFrame, block_size: int, with_surplus: bool
) -> DataFrame:
    stream = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stream")
    rows = rows.select("*", stream)
    buckets = materialize(_bucket_sums(rows), "buckets")
    num_blocks = div(F.sum("amount") + block_size - 1, F.lit(block_size))
    lengths = buckets.groupBy("stream").agg(num_blocks.alias("length"))
    integer_weight = (
        F.sum(_to_decimal(F.col("weight"))) * 10**_WEIGHT_DECIMALS
    ).cast("decimal(38, 0)")
    stream_weights = (
        weights.groupBy(stream).agg(integer_weight.alias("weight")).filter("weight > 0")
    )
    streams = materialize(stream_weights.join(lengths, "stream"), "streams")
    weight_sum = streams.agg(F.sum("weight")).first()[0]
    streams = streams.withColumn("total", F.lit(weight_sum).cast("decimal(38, 0)"))

    block, length, weight, total = map(F.col, ("block", "length", "weight", "total"))
    exhaustion_deadline = F.min(deadline(length, weight, total))
    last_deadline = F.max(deadline(length - 1, weight, total))
    horizon = (
        F.greatest(exhaustion_deadline, last_deadline)
        if with_surplus
        else exhaustion_deadline
    )
    slots = materialize(
        build_schedule(streams, streams.agg(horizon).first()[0] or 0), "timetable"
    )
    missing_blocks = slots.join(F.broadcast(streams), "stream").filter(block >= length)
    end_slot = missing_blocks.agg(F.min("slot")).first()[0] or 0

    scheduled = (
        _with_offsets(rows, buckets)
        .withColumn("block", div(F.col("offset"), F.lit(block_size)))
        .join(slots, ["stream", "block"], "left")
        .join(F.broadcast(streams), "stream", "left")
    )
    return _select_schedule_columns(scheduled, weight, total, end_slot)


def _assign_slots_by_period(
    rows: DataFrame, weights: Mapping[str | None, int], block_size: int
) -> DataFrame:
    spark, sources = rows.sparkSession, list(weights)
    source_array = F.from_json(F.lit(json.dumps(sources)), "array<string>")
    streams = spark.range(1).select(
        F.posexplode(source_array).alias("stream", "source")
    )
    rows = rows.join(F.broadcast(streams), "source", "left").withColumn(
        "stream",
        F.coalesce("stream", F.lit(sources.index(None) if None in sources else -1)),
    )
    buckets = _bucket_sums(rows)
    totals = dict(buckets.groupBy("stream").sum("amount").collect())
    lengths = [
        -(-totals.get(stream, 0) // block_size) for stream in range(len(weights))
    ]
    slot_counts = [
        weight if length else 0 for weight, length in zip(weights.values(), lengths)
    ]
    divisor = gcd(*slot_counts) or 1
    slot_counts = [count // divisor for count in slot_counts]
    period = sum(slot_counts)
    if period > MAX_PERIOD:
        raise ValueError(f"the weights must add up to at most {MAX_PERIOD}")

    # Map zero weights to null, since per-stream values are only defined for weighted streams.
    weight = F.nullif(F.get(_array_literal(slot_counts), "stream"), F.lit(0))
    period_schedule = _schedule_period(spark, slot_counts)

    def with_slot(blocks: DataFrame) -> DataFrame:
        keyed = blocks.withColumn("turn", F.col("block") % weight)
        joined = keyed.join(F.broadcast(period_schedule), ["stream", "turn"], "left")
        return joined.withColumn(
            "slot", div(F.col("block"), weight) * period + F.col("phase")
        )

    missing_blocks = spark.range(1).select(
        F.posexplode(_array_literal(lengths)).alias("stream", "block")
    )
    end_slot = with_slot(missing_blocks).agg(F.min("slot")).first()[0] or 0

    blocks = _with_offsets(rows, buckets).withColumn(
        "block", div(F.col("offset"), F.lit(block_size))
    )
    return _select_schedule_columns(with_slot(blocks), weight, period, end_slot)


def _select_schedule_columns(
    df: DataFrame, weight: Column, total: Column | int, end_slot: int
) -> DataFrame:
    block = F.col("block")
    return df.select(
        "row",
        "offset",
        (weight.cast("double") / total).alias("target_share"),
        "block",
        release(block, weight, total).alias("release"),
        deadline(block, weight, total).alias("deadline"),
        "slot",
        F.coalesce(F.col("slot") < end_slot, F.lit(False)).alias("selected"),
    )


def _assign_buckets(docs: DataFrame, size: Column | str | None, seed: int) -> DataFrame:
    """Bucket rows by ranges of the seeded hash that defines their shuffled order."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions
    row_size = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    return docs.select(
        "source",
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        row_size.cast("bigint").alias("amount"),
    ).withColumn("bucket", F.shiftright("draw", 64 - num_buckets.bit_length()))


def _bucket_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("stream", "bucket").agg(F.sum("amount").alias("amount"))


def _with_offsets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add each row's ``offset`` within its stream without moving the stream to one partition."""
    bucket_offset = F.sum("amount").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - F.col("amount")
    bucket_window = (
        Window.partitionBy("stream", "bucket")
        .orderBy("draw", F.xxhash64(F.to_json("row")))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    starts = buckets.select("stream", "bucket", bucket_offset.alias("earlier"))
    offset = F.col("earlier") + F.sum("amount").over(bucket_window) - F.col("amount")
    return rows.join(starts, ["stream", "bucket"]).select(
        "row", "stream", offset.alias("offset")
    )


def _schedule_period(spark: SparkSession, slot_counts: Sequence[int]) -> DataFrame:
    """Assign a slot (``phase``) to each ``turn`` of each ``stream``, earliest deadline first."""
    period = sum(slot_counts)
    weights = _array_literal(slot_counts)

    def fill_slot(state: Column, _: Column) -> Column:
        def deadline_if_released(block: Column, weight: Column) -> Column:
            is_released = release(block, weight, period) <= F.size(state.served)
            return F.when(
                weight > 0, F.when(is_released, deadline(block, weight, period))
            )

        def advance_stream(stream: Column) -> Column:
            block_counts = F.transform(
                state.done, lambda count, index: count + (index == stream).cast("int")
            )
            return F.struct(
                block_counts.alias("done"),
                F.array_append(state.served, stream).alias("served"),
            )

        deadlines = F.zip_with(state.done, weights, deadline_if_released)
        return bind_once(
            bind_once(
                deadlines, lambda arr: F.array_position(arr, F.array_min(arr)) - 1
            ),
            advance_stream,
        )

    initial_state = F.struct(
        _array_literal([0] * len(slot_counts)).alias("done"),
        _array_literal([]).alias("served"),
    )
    stream_order = F.aggregate(
        F.array_repeat(F.lit(0), period), initial_state, fill_slot
    ).served
    turn = F.row_number().over(Window.partitionBy("stream").orderBy("phase")) - 1
    slots = spark.range(1, numPartitions=1).select(
        F.posexplode_outer(stream_order).alias("phase", "stream")
    )
    return slots.withColumn("turn", turn)


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums don't depend on row order."""
    return value.cast(f"decimal(38, {_WEIGHT_DECIMALS})")


def _array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
