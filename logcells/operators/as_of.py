"""As-of joins of events to other events or to stored rows, without a per-key cross product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcells.functions.text import not_empty, or_empty
from logcells.operators.hot_keys import salted_left_join
from logcells.operators.ordered import SLICE_COLUMN, scan_in_order, with_slices
from logcells.operators.versions import cell_map, prefilter_versions
from logcells.schema import CELL_KEY
from logcells.storage import materialize


def nearest_match(
    timeline: DataFrame,
    keys: Sequence[str],
    tolerance_seconds: int,
    *,
    carry: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """As-of join each non-candidate event to the nearest candidate with the same ``keys``.

    ``timeline`` must have ``event_id``, ``second`` and ``is_candidate``; duplicate rows are
    dropped. The match is the latest candidate up to ``tolerance_seconds`` earlier, with ties broken
    by highest ID. With ``forward``, it is the earliest candidate up to that much later, with ties
    broken by lowest ID. Both directions include the same second, and null or empty keys never
    match. The ``match`` column holds the candidate's ``event_id``, ``second`` and ``carry``
    columns, or null if there is no match.

    Events and candidates are sorted together per key and scanned once, so the cost stays linear
    even for hot keys.
    """
    is_candidate = F.col("is_candidate")
    eligible = timeline
    for key in keys:
        eligible = eligible.filter(~is_candidate | not_empty(F.col(key)))
    eligible = eligible.withColumns({key: or_empty(F.col(key)) for key in keys})
    eligible = eligible.withColumn("turn", is_candidate if forward else ~is_candidate)

    sort_cols = ["second", "turn", "event_id"]
    candidate = F.when(is_candidate, F.struct("event_id", "second", *carry))
    events = (
        with_slices(eligible, keys, sort_cols).distinct().withColumn("offer", candidate)
    )
    direction = {"following" if forward else "previous": {"match": "offer"}}
    within_tolerance = (
        F.abs(F.col("second") - F.col("match.second")) <= tolerance_seconds
    )
    return (
        scan_in_order(events, keys, sort_cols, **direction)
        .filter(~is_candidate)
        .withColumn("match", F.when(within_tolerance, F.col("match")))
        .drop(SLICE_COLUMN, "turn", "offer", "is_candidate")
    )


def rows_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """For each ``event_id``, look up the ``cells`` of its ``row_key`` as of its ``event_time``.

    ``last_written_at`` is the latest write time of those cells. If no version exists yet, it is
    null and the map is empty. Events are sorted together with the versions of each cell visible to
    them, so the cost scales with the output size rather than with events times versions per row.
    """
    versions = prefilter_versions(versions, events.select("row_key").distinct())
    versions = materialize(
        versions.select(*CELL_KEY, "written_at", "cell_value"), "wanted-versions"
    )
    columns_by_row = (
        versions.groupBy(*CELL_KEY)
        .agg(F.min("written_at").alias("since"))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("qualifier", "since")).alias("columns"))
    )
    visible_columns = F.filter(
        "columns", lambda column: column.since <= F.col("event_time")
    )
    reads = salted_left_join(events, columns_by_row, ["row_key"], "event_id").select(
        *events.columns, F.explode(visible_columns.qualifier).alias("qualifier")
    )
    writes = versions.select(
        *CELL_KEY,
        F.col("written_at").alias("event_time"),
        F.struct("written_at", "cell_value").alias("version"),
    )
    timeline = materialize(
        reads.unionByName(writes, allowMissingColumns=True), "as-of-timeline"
    )

    # Writes have a null event_id, so they sort before reads with the same timestamp.
    sort_cols = ["event_time", "event_id", "version"]
    snapshots = (
        scan_in_order(
            with_slices(timeline, CELL_KEY, sort_cols[:2]),
            CELL_KEY,
            sort_cols,
            previous={"seen": "version"},
        )
        .filter(F.isnotnull("event_id"))
        .select("event_id", "qualifier", "seen.*")
        .groupBy("event_id")
        .agg(cell_map().alias("cells"), F.max("written_at").alias("last_written_at"))
    )
    return events.join(snapshots, "event_id", "left").select(
        "event_id",
        F.coalesce("cells", F.create_map()).alias("cells"),
        "last_written_at",
    )
