"""Resolve stored cell versions into current values, wide rows and history.

The functions take either plain versions, where the last one written is current, or the versions
of a :class:`~logcells.sinks.cell_table.CellTable`, where the last one loaded is current.
Ties go to the greatest value. Versions are resolved by aggregation, so those of a hot cell are
partially aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.operators.hot_keys import salted_left_join
from logcells.operators.ordered import scan_in_order, with_slices
from logcells.operators.shares import reduce_cells
from logcells.schema import CELL_KEY, COLUMN_FAMILY, SPREAD_COLUMN
from logcells.storage import materialize

# Maximum number of keys to broadcast, as one 8-byte hash each.
MAX_BROADCAST_KEYS = 4_000_000

# Size limit for broadcasting full keys, and the overhead of each key beyond its text.
MAX_BROADCAST_BYTES = 64 << 20
_KEY_OVERHEAD_BYTES = 48


def version_rank_struct(versions: DataFrame) -> Column:
    """Build a sortable struct whose maximum within a cell is the current version."""
    if "load_no" in versions.columns:
        return F.struct("load_no", "origin", "seq", "cell_value", "written_at")
    return F.struct("written_at", "cell_value")


def current_cells(versions: DataFrame, **measures: Column) -> DataFrame:
    """Return each cell's current version, and any ``measures`` aggregated over all its versions.

    Eagerly counts ``versions`` to bound the partition size.
    """
    return reduce_cells(versions, lambda df: current_cells_in_partition(df, **measures))


def current_cells_in_partition(versions: DataFrame, **measures: Column) -> DataFrame:
    """Like :func:`current_cells`, for use in a transform whose input is already partitioned."""
    return (
        versions.groupBy(*CELL_KEY)
        .agg(
            F.max(version_rank_struct(versions)).alias("current"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(
            "row_key",
            F.lit(COLUMN_FAMILY).alias("col_family"),
            "qualifier",
            "current.*",
            *measures,
        )
    )


def merge_current_cells(resolved: DataFrame, updates: DataFrame) -> DataFrame:
    """Return :func:`current_cells` of both inputs; ``resolved`` must have one version per cell.

    If ``updates`` is small, only the affected rows are shuffled, and the rest of ``resolved``
    passes through unchanged. That is the usual state of a table between two compactions.
    """
    update_count = updates.count()
    if update_count > MAX_BROADCAST_KEYS:
        return current_cells(resolved.unionByName(updates))
    if update_count == 0:
        return resolved.select(current_cells_in_partition(updates).columns)
    matched = _broadcast_join_on_hash(resolved, updates, "row_key", "semi")
    unmatched = _broadcast_join_on_hash(resolved, updates, "row_key", "anti")
    merged = current_cells(matched.unionByName(updates))
    return merged.union(unmatched.select(merged.columns))


def prefilter_versions(
    versions: DataFrame, lookup_keys: DataFrame, key: str = "row_key"
) -> DataFrame:
    """Return a superset of the versions whose ``key`` is in ``lookup_keys``.

    False positives are rare if ``lookup_keys`` is small enough to broadcast. The versions are not
    shuffled, so those of a hot row stay spread across partitions until they are aggregated.
    This is only an optimization: callers reduce the versions, and then apply an exact filter.
    """
    if lookup_keys.count() > MAX_BROADCAST_KEYS:
        return versions
    return _broadcast_join_on_hash(versions, lookup_keys, key, "semi")


def filter_by_keys(
    versions: DataFrame, keys: DataFrame, keep: bool = True
) -> DataFrame:
    """Semi join a table's versions on the string columns of ``keys``; anti join if not ``keep``.

    ``keys`` must be distinct. It is measured, and broadcast if small; otherwise the join is salted.
    """
    key_bytes = F.sum(sum(map(F.octet_length, keys.columns), _KEY_OVERHEAD_BYTES))
    if (keys.agg(key_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        filtered = versions.join(
            F.broadcast(keys), keys.columns, "semi" if keep else "anti"
        )
    else:
        flagged = salted_left_join(
            versions,
            keys.withColumn("matches", F.lit(True)),
            keys.columns,
            SPREAD_COLUMN,
        )
        filtered = flagged.filter(F.isnotnull("matches") == keep)
    return filtered.select(versions.columns)


def merge_writer_runs(
    resumed: DataFrame, all_versions: DataFrame, writer: Column
) -> DataFrame:
    """Reset ``load_no`` to the writer's earlier run, for cells no other writer has written since.

    An incremental writer gets a new rank each time another writer interleaves with it. For cells
    that no other writer has written since, its own ordering must still apply. ``all_versions``
    has every version of the rows in ``resumed``, and ``writer`` maps a ``load_no`` to its writer.
    """
    run_key = [*CELL_KEY, "load_no"]
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("load_no")
    writer_changed = ~F.col("writer").eqNullSafe(F.lag("writer").over(cell_window))
    earlier_runs = (
        all_versions.select(*run_key)
        .distinct()
        .withColumn("writer", writer)
        .withColumn("held_since", F.when(writer_changed, F.col("load_no")))
        .select(*run_key, F.max("held_since").over(cell_window).alias("held_since"))
        .filter(F.col("held_since") < F.col("load_no"))
    )
    joined = salted_left_join(resumed, earlier_runs, run_key, SPREAD_COLUMN)
    return joined.withColumn("load_no", F.coalesce("held_since", "load_no")).select(
        resumed.columns
    )


def current_value_where(versions: DataFrame, condition: Column) -> Column:
    """Build an aggregate for the current value among the versions that match ``condition``."""
    return F.max(F.when(condition, version_rank_struct(versions)))["cell_value"]


def pivot_current_values(
    versions: DataFrame, qualifiers: Mapping[str, str]
) -> DataFrame:
    """Pivot current values to one row per key; ``qualifiers`` maps column names to qualifiers."""
    ranked = versions.select(*CELL_KEY, version_rank_struct(versions).alias("version"))
    return ranked.groupBy("row_key").agg(
        *(
            F.max(
                F.when(F.col("qualifier") == qualifier, F.col("version"))
            ).cell_value.alias(name)
            for name, qualifier in qualifiers.items()
        )
    )


def cell_map() -> Column:
    """Aggregate a row's current cells into a map from qualifier to value."""
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("qualifier", "cell_value")))
    )


def to_wide_rows(
    versions: DataFrame, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row of current cells per ``row_key``, limited to ``lookup_keys`` if given.

    Old versions and unrequested rows are dropped before the cells are collected into a map.
    """
    if lookup_keys is not None:
        versions = prefilter_versions(versions, lookup_keys)
    cells = current_cells(versions, last_written_at=F.max("written_at"))
    return (
        (cells if lookup_keys is None else cells.join(lookup_keys, "row_key", "semi"))
        .groupBy("row_key")
        .agg(
            cell_map().alias("cells"),
            F.count("*").alias("column_count"),
            F.max("last_written_at").alias("last_written_at"),
        )
    )


def value_history(versions: DataFrame) -> DataFrame:
    """Return each cell's value history as contiguous validity periods, numbered from 1."""
    order_by = ["written_at"]
    latest_value = F.max(version_rank_struct(versions)).cell_value.alias("cell_value")
    deduplicated = materialize(
        versions.groupBy(*CELL_KEY, *order_by).agg(latest_value), "instants"
    )
    lagged = scan_in_order(
        with_slices(deduplicated, CELL_KEY, order_by),
        CELL_KEY,
        order_by,
        previous={"old_value": "cell_value"},
    )
    is_change = ~F.col("cell_value").eqNullSafe(F.col("old_value"))
    changes = materialize(lagged.filter(is_change).drop("old_value"), "changes")
    periods = scan_in_order(
        changes,
        CELL_KEY,
        order_by,
        sums={"period_no": F.lit(1)},
        following={"valid_to": "written_at"},
    )
    return periods.select(
        *CELL_KEY,
        "period_no",
        "cell_value",
        F.col("written_at").alias("valid_from"),
        "valid_to",
    )


def _broadcast_join_on_hash(
    versions: DataFrame, small_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Broadcast semi or anti join on a key's hash. Callers must check the size of ``small_df``."""
    hashes = F.broadcast(small_df.select(F.xxhash64(key).alias("key_hash")).distinct())
    return versions.join(hashes, F.xxhash64(key) == F.col("key_hash"), how)
