"""Data quality reports that profile the logs and evaluate the row key design against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcells.functions import keys
from logcells.functions.text import content_digest, not_blank, text_array
from logcells.operators import json_logs, log_cells, pipe_logs
from logcells.operators.hot_keys import salted_left_join
from logcells.operators.ordered import number_in_order
from logcells.operators.shares import reduce_cells, reduce_events
from logcells.schema import CELL_KEY
from logcells.sinks.sorted_files import CELL_ORDER
from logcells.storage import materialize

# Maps a variant's schema prefix to its JSON type. All other schemas are numeric.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def sorted_cell_positions(json_lines: DataFrame, pipe_lines: DataFrame) -> DataFrame:
    """Assign cell and row numbers to the distinct cells of both feeds, in bulk file sort order."""

    def deduplicate(cells: DataFrame) -> DataFrame:
        return cells.select(*CELL_ORDER).distinct()

    json_cells = reduce_events(
        json_lines, lambda events: deduplicate(log_cells.line_cells(events))
    )
    pipe_cells = reduce_cells(pipe_logs.cells(pipe_lines), deduplicate)
    # The feeds are disjoint: salted keys contain the delimiter, which terminates a pipe log key.
    cells = materialize(
        json_cells.union(pipe_cells), "distinct-cells", small_splits=True
    )
    return number_in_order(cells, CELL_ORDER, number="cell_no", rank="row_no")


def salt_balance(lines: DataFrame) -> DataFrame:
    """Return the line count, deduplicated cell count and top identity for each of the 256 salts."""
    is_line = F.isnotnull("identity")
    identity_counts = (
        reduce_events(lines, _count_lines_and_cells)
        .groupBy(keys.salt(F.col("row_key")).alias("salt"), "identity")
        .agg(F.sum("count").alias("count"), F.count("qualifier").alias("cells"))
    )
    hottest = F.min(
        F.when(is_line, F.struct((-F.col("count")).alias("minus_lines"), "identity"))
    )
    salt_stats = identity_counts.groupBy("salt").agg(
        F.sum(F.when(is_line, F.col("count"))).alias("line_count"),
        F.sum("cells").alias("cell_count"),
        hottest.identity.alias("top_identity"),
        (-hottest.minus_lines).alias("top_identity_lines"),
    )
    all_salts = lines.sparkSession.range(1, numPartitions=1).select(
        F.explode(text_array(keys.SALTS)).alias("salt")
    )
    mean_cells = F.avg("cell_count").over(Window.partitionBy())
    return (
        all_salts.join(salt_stats, "salt", "left")
        .fillna(0)
        .select(
            "salt",
            "line_count",
            "cell_count",
            F.try_divide("cell_count", mean_cells).alias("load_factor"),
            "top_identity",
            "top_identity_lines",
        )
    )


def _count_lines_and_cells(events: DataFrame) -> DataFrame:
    """Count writes per qualifier and lines per identity for each row key, in one pass.

    Each line is counted through a marker row with a null qualifier, emitted alongside the line's
    single ``time`` cell. Lines without items are therefore padded with an empty placeholder item,
    whose cells are then filtered out.
    """
    has_cells = F.col("has_cells")
    is_line = F.col("is_line")
    events = events.withColumn("has_cells", F.col("item_count") > 0)
    padded = events.withColumns(
        {
            "items": F.when(has_cells, F.col("items")).otherwise(
                F.array(F.create_map())
            ),
            "item_count": F.greatest("item_count", F.lit(1)),
        }
    )
    is_time_cell = F.col("group_no") == log_cells.TIME
    line_flags = F.when(is_time_cell, F.lit([False, True])).otherwise(F.lit([False]))
    return (
        log_cells.line_cells(padded)
        .withColumn("is_line", F.explode(line_flags))
        .filter(is_line | has_cells)
        .groupBy(
            "row_key",
            F.when(is_line, F.col("identity_text")).alias("identity"),
            F.when(~is_line, F.col("qualifier")).alias("qualifier"),
        )
        .count()
    )


def row_key_collisions(lines: DataFrame) -> DataFrame:
    """Find row keys on which distinct lines collide and overwrite each other, with the cause.

    The cause is the same identity and millisecond (``same_identity``), identities that differ only
    in the part truncated by hashing (``cut_identity``), or a shared hash prefix (``short_hash``).
    """
    distinct_lines = (
        json_logs.parse_events(lines)
        .groupBy(
            "row_key",
            "identity_text",
            "identity_hash",
            content_digest(F.col("raw_line")),
        )
        .agg(F.count("*").alias("copies"), F.min("line_id").alias("line_id"))
    )
    identity_count = F.count_distinct("identity_text")
    cause = (
        F.when(identity_count == 1, "same_identity")
        .when(F.min("identity_hash") == F.max("identity_hash"), "cut_identity")
        .otherwise("short_hash")
    )
    return (
        distinct_lines.groupBy("row_key")
        .agg(
            F.sum("copies").alias("line_count"),
            F.count("*").alias("distinct_lines"),
            identity_count.alias("distinct_identities"),
            cause.alias("cause"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("distinct_lines") > 1)
    )


def overwritten_values(lines: DataFrame) -> DataFrame:
    """Count the values per qualifier that a load discards because each cell keeps only one."""

    def count_distinct_values(events: DataFrame) -> DataFrame:
        by_cell = log_cells.line_cells(events).groupBy(*CELL_KEY)
        return by_cell.agg(F.count_distinct("cell_value").alias("values"))

    value_count = F.col("values")
    return (
        reduce_events(lines, count_distinct_values)
        .groupBy("qualifier")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(value_count > 1).alias("conflict_rows"),
            F.sum(value_count - 1).alias("lost_values"),
            F.max(value_count).alias("max_values"),
        )
    )


def key_catalog(lines: DataFrame) -> DataFrame:
    """Catalog the keys in ``ext``, ``device`` and list items, with JSON types and date ranges."""

    def build_section(name: str, members: Column) -> Column:
        return F.struct(F.lit(name).alias("section"), members.alias("members"))

    map_type = "map<string,variant>"
    items = F.try_variant_get("document", "$.data.ext.list", f"array<{map_type}>")
    sections = F.concat(
        F.array(
            build_section("ext", F.try_variant_get("document", "$.data.ext", map_type)),
            build_section(
                "device", F.try_variant_get("document", "$.data.device", map_type)
            ),
        ),
        F.transform(items, lambda item: build_section("item", item)),
    )
    type_names = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    json_type = type_names[F.substring(F.schema_of_variant("value"), 1, 3)]
    is_blank = (F.col("json_type") == "null") | (
        (F.col("json_type") == "string") & ~not_blank(F.col("value").cast("string"))
    )
    return (
        json_logs.filter_accepted_lines(lines)
        .select("event_time", F.inline(sections))
        .select(
            "event_time", "section", F.explode("members").alias("key_name", "value")
        )
        .withColumn("json_type", F.coalesce(json_type, F.lit("number")))
        .groupBy("section", "key_name", "json_type")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if(is_blank).alias("blank_count"),
            F.min("event_time").cast("date").alias("first_day"),
            F.max("event_time").cast("date").alias("last_day"),
        )
    )


def late_arrivals(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Count lines, distinct row keys and files by arrival day and event day."""
    events = json_logs.parse_events(lines).select(
        "file_path", "row_key", F.col("event_time").cast("date").alias("event_day")
    )
    arrivals = log_files.select(
        "file_path", F.col("modified_at").cast("date").alias("arrival_day")
    )
    line_counts = materialize(events.groupBy(events.columns).count(), "rows-by-file")
    return (
        salted_left_join(line_counts, arrivals, ["file_path"], "row_key")
        .filter(F.isnotnull("arrival_day"))
        .groupBy(
            "arrival_day",
            "event_day",
            F.datediff("arrival_day", "event_day").alias("days_late"),
        )
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("row_key").alias("row_count"),
            F.count_distinct("file_path").alias("file_count"),
        )
    )
