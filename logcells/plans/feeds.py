"""Convert each input format into a load of cells and rejected records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.errors import MalformedInputError
from logcells.functions.times import UTC
from logcells.operators import (
    ad_records,
    json_logs,
    keyed_records,
    log_cells,
    pipe_logs,
)
from logcells.operators.hot_keys import find_hot_key_hashes, partition_sample
from logcells.operators.log_cells import DeviceValues
from logcells.operators.shares import (
    RowTransform,
    PartitionPlan,
    estimate_tasks_for_lines,
)
from logcells.schema import ACCEPTED, AD_QUALIFIERS, CELL_KEY, SPREAD_COLUMN
from logcells.sinks.cell_table import CELLS, REJECTS, Load, select_stored_columns
from logcells.sinks.commit_log import DATASET_COLUMN
from logcells.sinks.sorted_files import CELL_ORDER, range_partition
from logcells.storage import persist_in_scope

OnMalformed = Literal["quarantine", "drop", "fail"]

# Reject reasons for malformed JSON lines. Other rejects are well-formed but have no loadable event.
_MALFORMED_JSON_REASONS = ("malformed", "bad_device")

_COPIES_PER_CHUNK = 100_000

# Input columns that are preserved after parsing, if present.
_LINE_COLUMNS = ("line_id", "file_path", "position", "raw_line")


@dataclass(frozen=True)
class LoadOptions:
    """Options shared by all load styles.

    ``on_malformed``: "quarantine" stores rejected input with its reason, and "drop" discards it.
    "fail" raises before modifying the table if any input is malformed, and otherwise quarantines.
    ``zone``: the time zone used for the row keys and time cells of JSON logs.
    ``device_values``: see :data:`logcells.operators.log_cells.DeviceValues`.
    """

    on_malformed: OnMalformed = "quarantine"
    zone: str = UTC
    device_values: DeviceValues = "item"

    def __post_init__(self) -> None:
        for name, choices in (
            ("on_malformed", OnMalformed),
            ("device_values", DeviceValues),
        ):
            if getattr(self, name) not in get_args(choices):
                raise ValueError(f"{name} must be one of {get_args(choices)}")


DEFAULT_LOAD_OPTIONS = LoadOptions()


def json_load(
    lines: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    by: Sequence[str] = (),
) -> Load:
    """Build a load from JSON log lines, deduplicated to one value per cell and ``by`` group."""
    parsed = _parse_and_persist(lines, options, by)
    rejects = _json_rejects(parsed, options, by)
    to_latest_cells = partial(
        log_cells.latest_cells, device_values=options.device_values, by=by
    )
    cells, plan = _range_partition_cells(parsed, to_latest_cells)
    return Load(
        cells, rejects, resolved=not by, ranged=not plan.hot_rows, tasks=plan.tasks
    )


def json_writes_load(
    lines: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> Load:
    """Build a load of JSON log writes, ranked by the standard precedence for merge-on-read.

    Lines rarely share a row key, so deduplicating would shuffle every cell to remove only a few.
    """
    if options.on_malformed == "fail":
        parsed = _parse_and_persist(lines, options)
    else:
        parsed = json_logs.parse_validated(json_logs.validate(lines), options.zone)
    rows = log_cells.ranked_cells_and_rejects(parsed, options.device_values)
    combined = None
    if options.on_malformed == "quarantine":
        dataset = F.when(_is_accepted(), CELLS).otherwise(REJECTS).alias(DATASET_COLUMN)
        fields = _reject_fields(parsed, "json", "line_id", F.col("raw_line"))
        reject_columns = (
            F.when(~_is_accepted(), field).alias(name) for name, field in fields.items()
        )
        combined = select_stored_columns(rows, [dataset, *reject_columns])
    return Load(
        rows.filter(_is_accepted()), _json_rejects(parsed, options), together=combined
    )


def json_versions_load(
    lines: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    cumulative: bool = False,
) -> Load:
    """Build a load of all distinct cell values in JSON logs, ranked by the standard precedence.

    ``cumulative`` repeats each value once per occurrence in the items' cumulative column lists.
    """
    parsed = _parse_and_persist(lines, options)
    rejects = _json_rejects(parsed, options)
    to_distinct_cells = partial(
        log_cells.distinct_cells, device_values=options.device_values
    )
    cells, plan = _range_partition_cells(parsed, to_distinct_cells)
    if cumulative:
        return Load(_replicate_cells(cells, F.col("copies")), rejects)
    return Load(cells, rejects, ranged=not plan.hot_rows, tasks=plan.tasks)


def json_row_writes(
    lines: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the row writes for JSON log lines (unshuffled, in list order) and the side data."""
    parsed = _parse_and_persist(lines, options)
    writes = log_cells.row_mutations(
        parsed.filter(_is_accepted()), options.device_values
    )
    return writes, _json_rejects(parsed, options)


def pipe_load(lines: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS) -> Load:
    """Build a pipe log load, keeping each cell's last value by ``file_path``, then line order."""
    return parsed_pipe_load(pipe_logs.parse(lines), options)


def parsed_pipe_load(
    parsed: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> Load:
    """Like :func:`pipe_load`, but for lines that are already parsed."""
    rank_columns = [F.col("file_path").alias("origin"), F.col("position")]
    cells = _deduplicate_cells(parsed.filter(_is_accepted()), rank_columns)
    return Load(cells, _pipe_rejects(parsed, options), resolved=True)


def numbered_pipe_load(
    lines: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> Load:
    """Build a pipe log load, keeping each cell's last value by ``line_id`` (arrival order)."""
    cells = _deduplicate_cells(pipe_logs.cells(lines), [F.col("line_id").alias("seq")])
    return Load(cells, _pipe_rejects(pipe_logs.parse(lines), options), resolved=True)


def record_load(
    records: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> Load:
    """Build a load from keyed records, deduplicating cells by highest ``record_id``."""
    cells = _deduplicate_cells(
        keyed_records.cells(records), [F.col("record_id").alias("seq")]
    )
    content = F.to_json(F.struct("row_key", "cell"))
    rejects = _select_rejects(
        keyed_records.validate(records), "records", "record_id", content
    )
    return Load(cells, _apply_reject_policy(rejects, options), resolved=True)


def ad_record_load(
    records: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> Load:
    """Build a salted-key load from fixed-schema ad records, keeping the highest ``ad_event_id``."""
    content = F.to_json(F.struct(*AD_QUALIFIERS))
    rejects = _select_rejects(
        ad_records.validate(records), "ad_records", "ad_event_id", content
    )
    return Load(
        ad_records.latest_cells(records),
        _apply_reject_policy(rejects, options),
        resolved=True,
    )


def _deduplicate_cells(cells: DataFrame, rank_columns: Sequence[Column]) -> DataFrame:
    return (
        cells.groupBy(*CELL_KEY)
        .agg(
            F.max(F.struct(*rank_columns, "cell_value")).alias("winner"),
            F.count("*").alias("writes"),
        )
        .select(*CELL_KEY, "winner.*", "writes")
    )


def _replicate_cells(cells: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate cells in chunks so that copies of a hot cell are distributed across tasks."""
    chunk_start = F.col(SPREAD_COLUMN)
    chunk_starts = F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_CHUNK))
    chunks = cells.withColumn(SPREAD_COLUMN, F.explode(chunk_starts)).repartition(
        *CELL_ORDER, SPREAD_COLUMN
    )
    chunk_end = F.least(chunk_start + _COPIES_PER_CHUNK - 1, num_copies)
    return chunks.withColumn(
        "copy", F.explode(F.sequence(chunk_start, chunk_end))
    ).drop("copy")


def _is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def _parse_and_persist(
    lines: DataFrame, options: LoadOptions, by: Sequence[str] = ()
) -> DataFrame:
    """Validate, parse and persist JSON lines for reuse. Only rejected lines keep their raw text."""
    parsed = json_logs.parse_validated(
        json_logs.validate(lines), options.zone
    ).withColumns(
        {
            "line_bytes": F.octet_length("raw_line"),
            "raw_line": F.when(~_is_accepted(), F.col("raw_line")),
            "ext": F.map_filter("ext", lambda key, _: key != json_logs.LIST_KEY),
        }
    )
    input_columns = [name for name in lines.columns if name in (*_LINE_COLUMNS, *by)]
    return persist_in_scope(
        parsed.select(*input_columns, "verdict", "line_bytes", *log_cells.EVENT_COLUMNS)
    )


def _range_partition_cells(
    parsed: DataFrame, to_cells: RowTransform
) -> tuple[DataFrame, PartitionPlan]:
    """Return the cells, range-partitioned by row key unless keys are skewed, and the partition plan.

    Shuffling lines before they explode into about twenty cells each lets deduplication and sorting
    share one shuffle. However, it would send all lines for a hot key to a single task. With hot
    keys, their cells are instead aggregated map-side, and all cells are sorted afterwards.
    """
    events = parsed.filter(_is_accepted())
    event_count, line_bytes = events.agg(F.count("*"), F.sum("line_bytes")).first()
    num_tasks = estimate_tasks_for_lines(events.sparkSession, line_bytes or 0)
    plan = PartitionPlan(
        num_tasks,
        find_hot_key_hashes(
            partition_sample(events, event_count, num_tasks), "row_key"
        ),
    )
    if plan.hot_rows:
        return plan.reduce(events, to_cells), plan
    return to_cells(range_partition(events, ["row_key"], num_tasks)), plan


def _json_rejects(
    parsed: DataFrame, options: LoadOptions, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    rejects = _select_rejects(parsed, "json", "line_id", F.col("raw_line"), by)
    return _apply_reject_policy(
        rejects, options, F.col("reason").isin(*_MALFORMED_JSON_REASONS)
    )


def _pipe_rejects(parsed: DataFrame, options: LoadOptions) -> dict[str, DataFrame]:
    return _apply_reject_policy(
        _select_rejects(parsed, "pipe", "line_id", F.col("raw_line")), options
    )


def _select_rejects(
    validated: DataFrame,
    feed: str,
    id_column: str,
    content: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    fields = _reject_fields(validated, feed, id_column, content)
    return validated.filter(~_is_accepted()).withColumns(fields).select(*by, *fields)


def _reject_fields(
    validated: DataFrame, feed: str, id_column: str, content: Column
) -> dict[str, Column]:
    def column_or_null(name: str) -> Column:
        return F.col(name) if name.split(".")[0] in validated.columns else F.lit(None)

    return {
        "feed": F.lit(feed),
        "file_path": column_or_null("file_path").cast("string"),
        "input_id": column_or_null(id_column).cast("bigint"),
        "reason": F.col("verdict"),
        "content": content,
        "block": F.coalesce(
            column_or_null("position.block"), column_or_null("block")
        ).cast("bigint"),
    }


def _apply_reject_policy(
    rejects: DataFrame, options: LoadOptions, is_malformed: Column | None = None
) -> dict[str, DataFrame]:
    if options.on_malformed == "fail":
        bad_record = (
            rejects if is_malformed is None else rejects.filter(is_malformed)
        ).first()
        if bad_record:
            location = bad_record.file_path or f"record {bad_record.input_id}"
            raise MalformedInputError(
                f"{bad_record.reason} in {location}: {bad_record.content!r}"
            )
    return {} if options.on_malformed == "drop" else {REJECTS: rejects}
