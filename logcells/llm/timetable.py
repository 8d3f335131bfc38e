"""Compute the earliest-deadline-first (EDF) schedule of arbitrarily weighted streams in parallel.

Time is partitioned into spans. The backlog of pending blocks at any slot depends only on the
weights, and determines which blocks are deferred past the end of a span: in descending deadline
order, each block for which every backlog since its release has spare capacity. All spans are then
scheduled independently, with exactly the same result as a sequential slot-by-slot pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.functions.evaluation import bind_once
from logcells.storage import materialize

# Any span length greater than the number of streams gives the same schedule.
_MIN_SPAN_SLOTS = 128


def build_schedule(streams: DataFrame, num_slots: int) -> DataFrame:
    """Return the ``stream`` and ``block`` of each ``slot``, for at least the first ``num_slots``.

    ``streams`` has the columns ``stream``, ``weight`` (a positive integer) and ``total`` (the sum
    of the weights). Deadline ties go to the smaller ``stream``. A task holds about one block per
    stream at a time.
    """
    span_length = max(_MIN_SPAN_SLOTS, streams.count() + 1)
    num_spans = -(-num_slots // span_length)
    blocks = materialize(
        _released_blocks(streams, num_spans, span_length), "released-blocks"
    )
    scheduled = (
        blocks.join(
            _compute_delays(blocks, num_spans, span_length), ["stream", "block"], "left"
        )
        .withColumn("span", F.col("span") + F.zeroifnull("delay"))
        .filter(F.col("span") < num_spans)
    )
    start = F.col("span") * span_length
    requests = scheduled.withColumns(
        {
            "earliest": F.greatest(F.col("release") - start, F.lit(0)),
            "places": F.lit(span_length),
        }
    )
    assigned = _first_fit(requests, urgent_first=True)
    return assigned.select("stream", "block", (start + F.col("place")).alias("slot"))


def release(block: Column, weight: Column, total_weight: Column | int) -> Column:
    """Return the earliest slot in which a block can be scheduled."""
    return div(block * total_weight, weight)


def deadline(block: Column, weight: Column, total_weight: Column | int) -> Column:
    """Return a block's deadline slot (exclusive)."""
    return div((block + 1) * total_weight + weight - 1, weight)


def div(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, divisor)


def _released_blocks(streams: DataFrame, num_spans: int, span_length: int) -> DataFrame:
    """Return each block with its release ``span`` and backlog statistics.

    ``backlog`` is the backlog just before the release, ``left_over`` the backlog at the end of the
    span, and ``room`` the minimum backlog after the release, through the end of the span.
    """
    block = F.col("block")
    weight = F.col("weight")
    total_weight = F.col("total")
    end = (F.col("span") + 1) * span_length
    first, stop = (
        div(slot * weight + total_weight - 1, total_weight)
        for slot in (end - span_length, end)
    )
    span_window = Window.partitionBy("span")
    release_desc_window = span_window.orderBy(F.desc("release"))
    later_releases_window = release_desc_window.rangeBetween(
        Window.unboundedPreceding, -1
    )
    backlog = (
        F.col("released") - F.count("*").over(release_desc_window) - F.col("release")
    )
    spark = streams.sparkSession
    return (
        spark.range(num_spans)
        .toDF("span")
        .crossJoin(F.broadcast(streams))
        .withColumns({"first": first, "stop": stop})
        .repartition(spark.sparkContext.defaultParallelism, "span")
        .withColumn("released", F.sum("stop").over(span_window))
        .filter(F.col("first") < F.col("stop"))
        .withColumn("block", F.explode(F.sequence("first", F.col("stop") - 1)))
        .withColumn("release", release(block, weight, total_weight))
        .withColumn("deadline", deadline(block, weight, total_weight))
        .withColumns({"backlog": backlog, "left_over": F.col("released") - end})
        .withColumn(
            "room", F.least(F.min("backlog").over(later_releases_window), "left_over")
        )
        .select(
            "span",
            "stream",
            "block",
            "release",
            "deadline",
            "backlog",
            "left_over",
            "room",
        )
    )


def _compute_delays(blocks: DataFrame, num_spans: int, span_length: int) -> DataFrame:
    """Return the blocks deferred past their release span, with the ``delay`` in spans."""
    span_backlogs = blocks.groupBy("span").agg(
        F.min(F.least("backlog", "left_over")).alias("lowest"),
        F.min("left_over").alias("places"),
    )
    last_span = (
        F.least(div(F.col("deadline") - 1, F.lit(span_length)), F.lit(num_spans)) - 1
    )
    span_capacity = F.when(F.col("passed") == 0, F.col("room")).otherwise(
        F.col("lowest")
    )
    capacity = F.min(span_capacity).over(
        Window.partitionBy("stream", "block").orderBy("span")
    )
    crossed_spans = F.posexplode(F.sequence("span", last_span)).alias("passed", "span")
    requests = (
        blocks.filter(F.col("span") <= last_span)
        .select("stream", "block", "deadline", "room", crossed_spans)
        .join(span_backlogs, "span")
        .withColumn("earliest", F.col("places") - capacity)
    )
    deferred = _first_fit(requests, urgent_first=False)
    return deferred.groupBy("stream", "block").agg(F.count("*").alias("delay"))


def _first_fit(requests: DataFrame, urgent_first: bool) -> DataFrame:
    """Assign each block in turn its span's first free ``place`` at or after ``earliest``.

    ``places`` is the capacity of a span. Blocks that don't fit are dropped.
    """

    def allocate(acc: Column, request: Column) -> Column:
        def mark_occupied(pos: Column) -> Column:
            free = F.when(pos > 0, F.overlay(acc.free, F.lit("x"), pos)).otherwise(
                acc.free
            )
            taken = F.concat(acc.taken, F.array(pos - 1))
            return F.struct(free.alias("free"), taken.alias("taken"))

        return bind_once(
            F.position(F.lit("."), acc.free, request.earliest.cast("int") + 1),
            mark_occupied,
        )

    request = F.struct("deadline", "stream", "block", "earliest")
    queues = (
        requests.repartition(
            requests.sparkSession.sparkContext.defaultParallelism, "span"
        )
        .groupBy("span", "places")
        .agg(F.sort_array(F.collect_list(request), urgent_first).alias("queue"))
    )
    # Track free positions in a string, which is much faster to search and copy than an array.
    free = F.repeat(F.lit("."), F.col("places").cast("int"))
    initial_state = F.struct(
        free.alias("free"), F.array().cast("array<int>").alias("taken")
    )
    return (
        queues.withColumn("place", F.aggregate("queue", initial_state, allocate).taken)
        .select("span", F.inline(F.arrays_zip("queue", "place")))
        .filter(F.col("place") >= 0)
        .select("span", "queue.stream", "queue.block", "place")
    )
