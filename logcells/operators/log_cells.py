"""Flatten parsed log events into cells.

Every object in an event's list is one write to the event's row. It contains the item's own
fields and a copy of the fields shared by all items of the line. The functions here take the
output of :func:`logcells.operators.json_logs.parse_events`. They duplicate the shared cells per
item only where the output requires it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions.keys import key_time_text
from logcells.functions.text import not_blank, null_if_blank, or_empty
from logcells.operators.json_logs import LIST_KEY
from logcells.schema import ACCEPTED, CELL_KEY, COLUMN_FAMILY

# Column groups in write order; a later group overwrites an earlier one.
GROUPS = range(7)
EXT, ITEM, TIME, IP, SDK_V, SDK_V2, DEVICE = GROUPS

# Item-specific groups and their qualifier prefixes.
PREFIXES = {ITEM: "list_", DEVICE: "device_"}
SHARED_GROUPS = tuple(group for group in GROUPS if group not in PREFIXES)

# The event columns that this module reads.
EVENT_COLUMNS = (
    "row_key",
    "v",
    "v2",
    "device",
    "ext",
    "items",
    "item_count",
    "item_indexes",
)

# The source of a ``device_K`` cell's value. Loads have always written the list item's K, so that
# is the default; "device" writes the device's K instead.
DeviceValues = Literal["item", "device"]


def list_items(events: DataFrame) -> DataFrame:
    """Explode to one row per object item, with ``item_no``, ``item_fields`` and ``list_index``."""
    # A plain posexplode would make Spark parse each list twice, first to test if it is empty.
    items = events.select(
        "*", F.posexplode_outer("items").alias("item_no", "item_fields")
    )
    return items.filter(F.isnotnull("item_no")).withColumn(
        "list_index", F.get("item_indexes", "item_no")
    )


def item_cells(events: DataFrame, device_values: DeviceValues = "item") -> DataFrame:
    """Return one row per item and cell, with ``item_no`` and ``group_no``; duplicates are kept."""
    return _explode_cells(_item_groups(events), device_values)


def line_cells(events: DataFrame, device_values: DeviceValues = "item") -> DataFrame:
    """Like :func:`item_cells`, but emit shared cells once per line, with its last item."""
    is_item_specific = F.col("group_no").isin(*PREFIXES)
    is_last_item = F.col("item_no") == F.col("item_count") - 1
    return _explode_cells(
        _item_groups(events).filter(is_item_specific | is_last_item), device_values
    )


def ranked_cells(events: DataFrame, device_values: DeviceValues = "item") -> DataFrame:
    """Return :func:`line_cells` with ``seq``, which ranks a cell's values by item, then group.

    ``writes`` holds the line's item count on the ``time`` cell, which every item writes.
    """
    seq = F.col("item_no").cast("bigint") * len(GROUPS) + F.col("group_no")
    writes = F.when(F.col("group_no") == TIME, F.col("item_count")).otherwise(0)
    return line_cells(events, device_values).withColumns({"seq": seq, "writes": writes})


def ranked_cells_and_rejects(
    lines: DataFrame, device_values: DeviceValues = "item"
) -> DataFrame:
    """Return :func:`ranked_cells` for accepted lines, plus one row per rejected line."""
    is_accepted = F.col("verdict") == ACCEPTED
    # Give each rejected line one empty item, then keep only its IP cell, which is always written.
    placeholders = {"items": F.array(F.create_map()), "item_count": F.lit(1)}
    padded = lines.withColumns(
        {
            name: F.when(is_accepted, F.col(name)).otherwise(placeholder)
            for name, placeholder in placeholders.items()
        }
    )
    return ranked_cells(padded, device_values).filter(
        is_accepted | (F.col("group_no") == IP)
    )


def latest_cells(
    events: DataFrame, device_values: DeviceValues = "item", by: Sequence[str] = ()
) -> DataFrame:
    """Return each cell's latest value by item, then group; ties go to the greatest value.

    The output keeps ``seq``, so that results of separate batches can be merged by the same rule.
    """
    return (
        ranked_cells(events, device_values)
        .groupBy(*CELL_KEY, *by)
        .agg(
            F.max(F.struct("seq", "cell_value")).alias("winner"),
            F.sum("writes").alias("writes"),
        )
        .select(
            *by,
            *CELL_KEY,
            F.lit(COLUMN_FAMILY).alias("col_family"),
            "winner.*",
            "writes",
        )
    )


def distinct_cells(
    events: DataFrame, device_values: DeviceValues = "item"
) -> DataFrame:
    """Return each cell's distinct values, with their highest ``seq`` from :func:`ranked_cells`.

    ``copies`` counts a value's occurrences in the arrays of :func:`keyed_columns`. It is computed
    without building those arrays: the cells of item i of n appear n - i times.
    """
    item_count = F.col("item_count").cast("bigint")
    item_copies = item_count - F.col("item_no")
    shared_copies = F.shiftright(item_count * (item_count + 1), 1)
    copies = F.when(F.col("group_no").isin(*PREFIXES), item_copies).otherwise(
        shared_copies
    )
    return (
        ranked_cells(events, device_values)
        .groupBy(*CELL_KEY, "cell_value")
        .agg(F.max("seq").alias("seq"), F.sum(copies).alias("copies"))
    )


def device_cells(events: DataFrame) -> DataFrame:
    """Return the item value and device value for each item and device key; blanks become null."""
    entries = list_items(events).select("*", F.explode("device"))
    cells = entries.withColumns(
        {
            "qualifier": F.concat(F.lit(PREFIXES[DEVICE]), "key"),
            "item_value": null_if_blank(F.col("item_fields")[F.col("key")]),
            "device_value": null_if_blank(F.col("value")),
        }
    )
    return cells.filter(F.coalesce("device_value", "item_value").isNotNull())


def row_mutations(events: DataFrame, device_values: DeviceValues = "item") -> DataFrame:
    """Build one row mutation per item; ``cells`` maps each qualifier to its last group's value."""
    ext, time, ip, v, v2 = map(F.col, _shared_cells())
    lines = events.withColumns(_shared_cells())
    lines = lines.withColumn("derived", F.concat(time, ip, _merge_cells(v, by=v2)))
    lines = lines.withColumn("shared", _merge_cells(ext, by=F.col("derived")))
    items = list_items(lines).withColumn("own", _own_cells(device_values))
    cells = _merge_cells(F.col("shared"), by=F.col("own"))
    return items.withColumn("cells", F.map_from_entries(cells))


def keyed_columns(events: DataFrame, device_values: DeviceValues = "item") -> DataFrame:
    """Return ``cols`` per item: its cells and those of all earlier items, sorted by qualifier.

    This is the cumulative mode of bulk staging. The output size is quadratic in the list length.
    """
    lines = events.withColumns(_shared_cells()).withColumn(
        "ordered", _sorted_cells(device_values)
    )
    items = lines.withColumn(
        "item_no", F.explode(F.transform("item_indexes", lambda _, i: i))
    )
    cumulative_cells = F.filter(
        "ordered", lambda cell: cell.item_no <= F.col("item_no")
    )
    return items.withColumn("cols", F.transform(cumulative_cells, _qualifier_and_value))


@cache
def cell_count() -> Column:
    """Count the rows that :func:`item_cells` would return for an event, without exploding it."""

    def add_item_cell_count(acc: Column, item: Column) -> Column:
        return sum(
            (F.size(_written_fields(group, item, "item")) for group in PREFIXES), acc
        )

    shared_count = sum(
        F.size(_written_fields(group, None, "item")) for group in SHARED_GROUPS
    )
    return F.aggregate(
        "items", F.col("item_count").cast("bigint") * shared_count, add_item_cell_count
    )


# The next four functions are the single definition of what each group writes. Cell rows come from
# generators, which Spark compiles; cell arrays come from the slower higher-order functions.


def _fields(group: int, item: Column | None) -> Column:
    if group == EXT:
        return F.col("ext")
    if group == ITEM:
        return item
    if group == TIME:
        return F.create_map(F.lit("time"), key_time_text(F.col("row_key")))
    if group == IP:
        return F.create_map(F.lit("ip"), or_empty(F.col("ext")["ip"]))
    if group == DEVICE:
        return F.coalesce("device", F.create_map())
    return F.create_map(F.lit("sdkVersion"), "v" if group == SDK_V else "v2")


def _qualifier(group: Column, key: Column) -> Column:
    prefixed = (
        F.when(group == n, F.concat(F.lit(prefix), key))
        for n, prefix in PREFIXES.items()
    )
    return F.coalesce(*prefixed, key)


def _value(
    group: Column,
    key: Column,
    value: Column,
    item: Column | None,
    device_values: DeviceValues,
) -> Column:
    if device_values not in get_args(DeviceValues):
        raise ValueError(
            f"device_values must be 'item' or 'device', not {device_values!r}"
        )
    if item is None or device_values == "device":
        return value
    return F.when(group == DEVICE, item[key]).otherwise(value)


def _is_written(group: Column, key: Column, cell_value: Column) -> Column:
    is_list = (group == EXT) & (key == LIST_KEY)
    return (group == IP) | (~is_list & not_blank(cell_value))


def _item_groups(events: DataFrame) -> DataFrame:
    groups = F.sequence(F.lit(GROUPS[0]), F.lit(GROUPS[-1]))
    return list_items(events).withColumn("group_no", F.explode(groups))


def _explode_cells(groups: DataFrame, device_values: DeviceValues) -> DataFrame:
    fields, columns, is_written = _cell_expressions(device_values)
    return groups.select("*", F.explode(fields)).withColumns(columns).filter(is_written)


@cache
def _cell_expressions(
    device_values: DeviceValues,
) -> tuple[Column, dict[str, Column], Column]:
    group, key, value, item = map(F.col, ("group_no", "key", "value", "item_fields"))
    fields = F.coalesce(*(F.when(group == n, _fields(n, item)) for n in GROUPS))
    columns = {
        "qualifier": _qualifier(group, key),
        "cell_value": _value(group, key, value, item, device_values),
    }
    return fields, columns, _is_written(group, key, F.col("cell_value"))


def _written_fields(
    group: int, item: Column | None, device_values: DeviceValues
) -> Column:
    """Return the entries of a group's field map that produce a cell."""
    group_no = F.lit(group)

    def is_written(field: Column) -> Column:
        return _is_written(
            group_no,
            field.key,
            _value(group_no, field.key, field.value, item, device_values),
        )

    return F.filter(F.map_entries(_fields(group, item)), is_written)


def _group_cells(
    group: int, item: Column | None, device_values: DeviceValues
) -> Column:
    group_no = F.lit(group)
    return F.transform(
        _written_fields(group, item, device_values),
        lambda field: F.struct(
            _qualifier(group_no, field.key).alias("qualifier"),
            _value(group_no, field.key, field.value, item, device_values).alias(
                "cell_value"
            ),
        ),
    )


@cache
def _shared_cells() -> dict[str, Column]:
    return {
        f"group_{group}": _group_cells(group, None, "item") for group in SHARED_GROUPS
    }


def _cells_of_item(item: Column, device_values: DeviceValues) -> Column:
    """Return all of an item's cells in group order. Requires the :func:`_shared_cells` columns."""
    return F.concat(
        *(
            (
                _group_cells(group, item, device_values)
                if group in PREFIXES
                else f"group_{group}"
            )
            for group in GROUPS
        )
    )


@cache
def _own_cells(device_values: DeviceValues) -> Column:
    item = F.col("item_fields")
    return F.concat(*(_group_cells(group, item, device_values) for group in PREFIXES))


def _merge_cells(cells: Column, by: Column) -> Column:
    """Merge two cell arrays; ``by`` overrides ``cells`` where their qualifiers match."""
    retained = F.filter(
        cells, lambda cell: ~F.array_contains(by.qualifier, cell.qualifier)
    )
    has_overlap = F.arrays_overlap(cells.qualifier, by.qualifier)
    return F.concat(F.when(has_overlap, retained).otherwise(cells), by)


@cache
def _sorted_cells(device_values: DeviceValues) -> Column:
    """Return all cells of a line, sorted by qualifier and then by write order."""

    def to_sortable_cells(item: Column, item_no: Column) -> Column:
        def with_position(cell: Column, cell_no: Column) -> Column:
            return F.struct(
                cell.qualifier, item_no.alias("item_no"), cell_no, cell.cell_value
            )

        return F.transform(_cells_of_item(item, device_values), with_position)

    return F.sort_array(F.flatten(F.transform("items", to_sortable_cells)))


def _qualifier_and_value(cell: Column) -> Column:
    return F.struct(cell.qualifier, cell.cell_value)
