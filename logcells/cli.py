"""Load event logs into a wide-column table of cells, maintain the table, and run reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pkgutil import resolve_name
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from logcells.errors import (
    ConcurrentRewriteError,
    IncompleteStagingError,
    VerificationError,
)
from logcells.functions.keys import SALTS
from logcells.operators.scans import key_range_scan, time_range_scan
from logcells.plans import (
    backups,
    copy_repair,
    erasure,
    feeds,
    id_index,
    loads,
    maintenance,
    replay,
    tracked_loads,
)
from logcells.queries import ads, logs, parsing, records, tables
from logcells.reports.rejected_lines import locate_rejects
from logcells.schema import AD_RECORD_SCHEMA, LINE_SCHEMA
from logcells.session import build_session
from logcells.sinks import client
from logcells.sinks.cell_table import CellTable
from logcells.sources.log_files import (
    JSON_SUFFIX,
    PIPE_SUFFIX,
    LogFiles,
    balanced_file_splits,
)
from logcells.sources.streams import FILES_PER_BATCH, log_stream, parquet_stream
from logcells.storage import escape_glob
from logcells.streaming import click_match, dedup, hourly_counts, ingest

logger = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (parsing, logs, records, tables, ads)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create a table, pre-split on the 256 salt prefixes by default."""
    table = CellTable.create(spark, args.table, args.split_points)
    if args.adopt:
        table.adopt(args.adopt, name="stored")


def check_logs(spark: SparkSession, args: Namespace) -> None:
    """List the lines in a log directory that a load would reject, by file and line number."""
    lines = LogFiles.in_folder(
        spark, args.folder, loads.LOG_SUFFIXES[args.format]
    ).lines()
    with balanced_file_splits(spark):
        _output(
            locate_rejects(lines, args.format).orderBy("file_path", "line_no"), args
        )


def load(spark: SparkSession, args: Namespace) -> None:
    """Upsert or bulk load a log directory or Parquet records."""
    request = loads.LoadRequest(
        args.kind, args.style, args.source, args.name, _options(args)
    )
    print(loads.load(CellTable(spark, args.table), request).name)


def upsert_pipe(spark: SparkSession, args: Namespace) -> None:
    """Upsert pipe-delimited logs from an hdfs:/// or file:/ directory."""
    print(
        loads.upsert_pipe_logs(
            args.folder, CellTable(spark, args.table), _options(args)
        ).name
    )


def stage_json(spark: SparkSession, args: Namespace) -> None:
    """Stage JSON logs as sorted files without publishing them, and print the staging directory."""
    staged = loads.stage_json_logs(
        spark, args.folder, args.staging_root, _options(args), args.cumulative
    )
    print(staged.folder)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a staging directory to a table."""
    print(loads.publish_staged(args.staging_folder, CellTable(spark, args.table)).name)


def load_new_json(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new JSON log files and print their arrival dates."""
    table = CellTable(spark, args.table)
    for run in tracked_loads.load_new_json_logs(
        args.folder, table, args.through, _options(args)
    ):
        print(run.details["load_day"])


def load_pipe_strictly(spark: SparkSession, args: Namespace) -> None:
    """Load new pipe-delimited files, rejecting any file that contains an invalid line."""
    table = CellTable(spark, args.table)
    tracked_loads.load_pipe_logs_strictly(args.folder, table)
    _write_report(tracked_loads.strict_load_report(table), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on text logs or Parquet files as they arrive in a directory."""
    if args.job == "click-match":
        df = parquet_stream(spark, args.inbox, AD_RECORD_SCHEMA, args.files_per_batch)
    elif args.parquet:
        df = parquet_stream(spark, args.inbox, LINE_SCHEMA, args.files_per_batch)
    else:
        suffix = PIPE_SUFFIX if args.job == "pipe" else JSON_SUFFIX
        df = log_stream(spark, args.inbox, suffix, args.files_per_batch)
    if args.job in ("json", "pipe"):
        start = (
            ingest.ingest_json_lines if args.job == "json" else ingest.ingest_pipe_lines
        )
        stream_query = start(
            df, CellTable(spark, args.target), _options(args), interval=args.interval
        )
    elif args.job == "dedup":
        if not args.state_partitions:
            raise ValueError(
                "dedup needs --state-partitions, which then holds for ever"
            )
        stream_query = dedup.deduplicate_lines(
            df, args.target, args.interval, state_partitions=args.state_partitions
        )
    else:
        stream_query = _FOLDER_STREAMS[args.job](df, args.target, args.interval)
    stream_query.awaitTermination()


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Send logs or keyed records to an external store via a client and print the write count."""
    connect = partial(resolve_name(args.client), *args.client_args)
    if args.create_table:
        client.create_table(connect, args.table_name, args.split_points)
    destination = connect, args.table_name, args.quarantine, _options(args)
    if args.feed == "records":
        print(loads.deliver_records(_read_parquet(spark, args.source), *destination))
    else:
        print(loads.deliver_logs(spark, args.feed, args.source, *destination))


def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load corrections for quarantined log lines and release those whose correction is accepted."""
    table = CellTable(spark, args.table)
    corrections_df = _read_parquet(spark, args.mends)
    _write_report(replay.replay_quarantine(table, corrections_df, args.zone), args)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the requested accounts' rows and print the superseded paths you must then delete."""
    result = erasure.erase_accounts(
        _read_parquet(spark, args.requests), CellTable(spark, args.table)
    )
    logger.info("rejected %d requests without an account", result.rejected.count())
    _write_report(result.report, args)
    print(*result.superseded, sep="\n")


def repair_copy(spark: SparkSession, args: Namespace) -> None:
    """Repair a replica so that it matches its source table."""
    repair = copy_repair.repair_replica(
        CellTable(spark, args.table), CellTable(spark, args.copy)
    )
    repair.prefixes.orderBy("key_prefix").show()
    _write_report(repair.cells, args)


def back_up(spark: SparkSession, args: Namespace) -> None:
    """Create the pending daily backups up to a completed day and print their dates."""
    for backup in backups.create_daily_backups(
        CellTable(spark, args.table), args.backups, args.day
    ):
        print(backup.details["day"])
    _write_report(backups.backup_report(spark, args.backups), args)


def restore_backup(spark: SparkSession, args: Namespace) -> None:
    """Restore the backups up to a given date into a new table."""
    backups.restore_backup(spark, args.backups, args.day, args.target)


def backfill_device_values(spark: SparkSession, args: Namespace) -> None:
    """Backfill the device cells of previously loaded JSON logs with device-level values."""
    print(
        loads.backfill_device_values(
            args.folder, CellTable(spark, args.table), args.zone
        ).name
    )


def resplit(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table into the given number of regions of roughly equal size."""
    _write_report(maintenance.resplit(CellTable(spark, args.table), args.regions), args)


def index_ids(spark: SparkSession, args: Namespace) -> None:
    """Build a secondary index from ids to event rows in the target table."""
    id_index.build_index(
        CellTable(spark, args.table).versions(), CellTable(spark, args.target)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Keep only the current version of each cell."""
    _write_report(maintenance.compact(CellTable(spark, args.table)), args)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a table to a point in time (UTC), discarding all later writes."""
    _write_report(maintenance.restore(CellTable(spark, args.table), args.point), args)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Remove events whose row key timestamp is before the cutoff."""
    _write_report(
        maintenance.purge_expired_rows(CellTable(spark, args.table), args.cutoff), args
    )


def migrate_zone(spark: SparkSession, args: Namespace) -> None:
    """Copy a table into an empty target table, converting row keys to another time zone."""
    source = CellTable(spark, args.table)
    target = CellTable(spark, args.target)
    _write_report(
        maintenance.migrate_zone(source, target, args.from_zone, args.to_zone), args
    )


def export_ad_records(spark: SparkSession, args: Namespace) -> None:
    """Export event rows as fixed-schema ad records."""
    maintenance.export_ad_records(CellTable(spark, args.table).versions(), args.target)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List table directories that are no longer, or not yet, used by readers."""
    for folder in CellTable(spark, args.table).log.unused_folders():
        print(folder)


def cells(spark: SparkSession, args: Namespace) -> None:
    """Read the current value of each cell, optionally limited to a key range."""
    table = CellTable(spark, args.table)
    if args.start_key or args.stop_key:
        _output(
            key_range_scan(table.versions_between(args.start_key, args.stop_key)), args
        )
    else:
        _output(table.cells(), args)


def rejects(spark: SparkSession, args: Namespace) -> None:
    """Read the quarantined input."""
    _output(CellTable(spark, args.table).rejects(), args)


def scan(spark: SparkSession, args: Namespace) -> None:
    """Read events from a start time (inclusive) to an end time (exclusive)."""
    _output(
        time_range_scan(CellTable(spark, args.table).versions(), args.start, args.end),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet datasets."""
    _output(QUERIES[args.query](spark, args.data_dir), args)


_FOLDER_STREAMS = {
    "hourly-counts": hourly_counts.count_hourly,
    "click-match": click_match.match_clicks,
}

_HANDLED_ERRORS = (
    OSError,
    ValueError,
    ConcurrentRewriteError,
    IncompleteStagingError,
    VerificationError,
)

_LOAD_OPTIONS = ("--on-malformed", "--zone", "--device-values")
_DELIVERY_OPTIONS = (
    "--client-args",
    "--create-table",
    "--split-points",
    *_LOAD_OPTIONS,
)
_STREAM_OPTIONS = ("--parquet", "--interval", "--files-per-batch", "--state-partitions")

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    create_table: ("table", "--split-points", "--adopt"),
    check_logs: ("format", "folder", "--output"),
    load: ("kind", "style", "source", "table", "--name", *_LOAD_OPTIONS),
    upsert_pipe: ("folder", "table", *_LOAD_OPTIONS),
    stage_json: ("folder", "staging_root", "--cumulative", *_LOAD_OPTIONS),
    publish: ("staging_folder", "table"),
    load_new_json: ("folder", "table", "--through", *_LOAD_OPTIONS),
    load_pipe_strictly: ("folder", "table", "--report"),
    stream: ("job", "inbox", "target", *_STREAM_OPTIONS, *_LOAD_OPTIONS),
    deliver: (
        "feed",
        "source",
        "client",
        "table_name",
        "quarantine",
        *_DELIVERY_OPTIONS,
    ),
    replay_quarantine: ("table", "mends", "--zone", "--report"),
    erase: ("requests", "table", "--report"),
    repair_copy: ("table", "copy", "--report"),
    back_up: ("table", "backups", "day", "--report"),
    restore_backup: ("backups", "day", "target"),
    backfill_device_values: ("folder", "table", "--zone"),
    resplit: ("table", "regions", "--report"),
    index_ids: ("table", "target"),
    compact: ("table", "--report"),
    restore: ("table", "point", "--report"),
    purge: ("table", "cutoff", "--report"),
    migrate_zone: ("table", "target", "from_zone", "to_zone", "--report"),
    export_ad_records: ("table", "target"),
    unused_folders: ("table",),
    cells: ("table", "--start-key", "--stop-key", "--output"),
    rejects: ("table", "--output"),
    scan: ("table", "start", "end", "--output"),
    query: ("query", "data_dir", "--output"),
}

_TIME = {"type": datetime.fromisoformat, "help": "such as 2025-03-04T18:00"}

# Arguments not listed here are parsed as plain strings.
_ARGUMENTS = {
    "kind": {"choices": loads.LOADERS_BY_KIND},
    "format": {"choices": loads.LOG_SUFFIXES},
    "style": {"choices": loads.WRITERS_BY_STYLE},
    "job": {"choices": ["json", "pipe", "dedup", *_FOLDER_STREAMS]},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of %(choices)s"},
    "feed": {"choices": [*loads.LOG_SUFFIXES, "records"]},
    "client": {"help": "what opens a client, given a table name; as module:name"},
    "day": {"type": date.fromisoformat, "help": "such as 2025-03-04"},
    "--client-args": {
        "nargs": "*",
        "default": (),
        "help": "passed ahead of the table name",
    },
    "--create-table": {
        "action": "store_true",
        "help": "have the client create the table first",
    },
    "--state-partitions": {
        "type": int,
        "help": "for dedup: one per 100 million lines to come",
    },
    "point": _TIME,
    "cutoff": _TIME,
    "start": _TIME,
    "end": _TIME,
    "regions": {"type": int},
    "--start-key": {"default": "", "help": "the first row key to read"},
    "--stop-key": {"default": "", "help": "the first row key not to read"},
    "--parquet": {
        "action": "store_true",
        "help": "the lines arrive numbered, as Parquet files",
    },
    "--split-points": {"nargs": "*", "default": SALTS, "metavar": "KEY"},
    "--adopt": {
        "metavar": "PATH",
        "help": "start with these Parquet cell versions, uncopied",
    },
    "--name": {"help": "skip the load if one of this name was published before"},
    "--on-malformed": {"choices": get_args(feeds.OnMalformed), "default": "quarantine"},
    "--zone": {
        "default": feeds.DEFAULT_LOAD_OPTIONS.zone,
        "help": "the clock that row keys carry",
    },
    "--device-values": {"choices": get_args(feeds.DeviceValues), "default": "item"},
    "--cumulative": {
        "action": "store_true",
        "help": "each item repeats the earlier items' cells",
    },
    "--through": {"type": date.fromisoformat, "help": "the last arrival day to load"},
    "--interval": {"help": "such as '1 minute'; without it, drain the folder and stop"},
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "--report": {"metavar": "PATH", "help": "write the job's report here, as Parquet"},
    "--output": {
        "metavar": "PATH",
        "help": "write Parquet here instead of showing the first rows",
    },
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using each function's name and docstring."""
    parser = ArgumentParser(prog="logcells", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logcells").setLevel(logging.INFO)
    try:
        args.run(build_session(f"logcells {args.run.__name__}"), args)
    except _HANDLED_ERRORS as exc:
        parser.exit(1, f"logcells: {exc}\n")


def _options(args: Namespace) -> feeds.LoadOptions:
    return feeds.LoadOptions(args.on_malformed, args.zone, args.device_values)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(path))


def _write_report(report: DataFrame, args: Namespace) -> None:
    if args.report:
        report.write.parquet(args.report)


def _output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
