"""Target table that stores cell versions in Parquet directories, tracked by a commit log."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells import storage
from logcells.functions.keys import SALTS, key_hour
from logcells.functions.text import text_array
from logcells.functions.times import epoch_micros, from_epoch_millis
from logcells.operators.regions import normalize_split_points, in_key_range
from logcells.operators.versions import (
    current_cells,
    merge_current_cells,
    prefilter_versions,
    merge_writer_runs,
)
from logcells.schema import (
    CELL_COLUMNS,
    COLUMN_FAMILY,
    SPREAD_COLUMN,
    VERSION_SCHEMA,
    require_schema,
)
from logcells.sinks.commit_log import (
    COMPRESSION,
    DATASET_COLUMN,
    Commit,
    CommitLog,
    write_partitioned,
    write_datasets,
)
from logcells.sinks.sorted_files import (
    parallelize_small_writes,
    write_by_region,
    write_sorted,
)

CELLS = "cells"
REJECTS = "rejects"

# Text file lines have no ``input_id``; they carry the byte offset of the block they start in.
REJECT_SCHEMA = "feed string, file_path string, input_id bigint, reason string, content string, block bigint"
STORED_SCHEMA = f"{VERSION_SCHEMA}, load_no int, origin string, seq bigint, writes bigint, key_hour string"

_DEFINITION_FILE = "_table.json"

# (start key, stop key); an empty string means unbounded.
KeyRange = tuple[str, str]
_FULL_KEY_RANGE = ("", "")

# Optional cell columns of a load. Missing ones get default values on read.
_OPTIONAL_COLUMNS = {
    "origin": "string",
    "seq": "bigint",
    "writes": "bigint",
    SPREAD_COLUMN: "bigint",
}


@dataclass(frozen=True)
class Load:
    """Cells to write, plus ``side_data`` (such as rejected input) to commit with them.

    ``cells`` requires ``row_key``, ``qualifier`` and ``cell_value``; other columns are optional.
    ``origin`` (a string, such as the input file) and then ``seq`` order the versions of a cell.
    ``writes`` counts the input writes a version represents; a multi-column write is counted on
    only one column. ``spread`` is a tiebreaker that lets a sort distribute equal cells across tasks.

    ``resolved`` guarantees one version per cell, which makes reads cheaper.
    ``ranged`` means the row keys are already range-partitioned, so a bulk load skips its shuffle.
    ``together`` is an optional union of all datasets, tagged by a ``dataset`` column, so an upsert
    can write them in one pass. ``tasks`` optionally sets the task count for sorting the cells.
    """

    cells: DataFrame
    side_data: Mapping[str, DataFrame] = field(default_factory=dict)
    resolved: bool = False
    ranged: bool = False
    together: DataFrame | None = None
    tasks: int | None = None

    def datasets(self, keep: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Return the DataFrames to write by dataset name; ``keep`` lists extra cell columns."""
        return {CELLS: select_stored_columns(self.cells, keep), **self.side_data}


def select_stored_columns(
    cells: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the cell columns that the table stores, plus those in ``keep``."""
    optional_columns = [
        F.col(name).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name in cells.columns
    ]
    return cells.withColumn("col_family", F.lit(COLUMN_FAMILY)).select(
        *CELL_COLUMNS, *optional_columns, *keep
    )


class CellTable:
    """A wide-column table with a single column family, ``ext``.

    Loads are append-only, so their cost is independent of table size. A cell's current version
    comes from the latest load that wrote it. Rewrites such as compaction switch readers to new
    files and retain the old ones for in-flight reads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open an existing table."""
        definition = storage.read_text(spark, f"{path}/{_DEFINITION_FILE}")
        if definition is None:
            raise FileNotFoundError(f"no cell table at {path}")
        self.spark = spark
        self.log = CommitLog(spark, path)
        self._definition = json.loads(definition)

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, split_points: Iterable[str] = SALTS
    ) -> CellTable:
        """Create an empty table, by default with one region per salt. Raise if it already exists."""
        definition = {
            "family": COLUMN_FAMILY,
            "compression": COMPRESSION,
            "split_points": normalize_split_points(split_points),
        }
        if not storage.create_text_atomically(
            spark, f"{path}/{_DEFINITION_FILE}", json.dumps(definition)
        ):
            raise FileExistsError(f"a cell table exists already at {path}")
        return cls(spark, path)

    @property
    def path(self) -> str:
        """The table's root path, including the URI scheme."""
        return self.log.root

    @property
    def split_points(self) -> tuple[str, ...]:
        """The start keys of all current regions except the first."""
        history = [self._definition, *(commit.details for commit in self.log.commits())]
        return tuple(
            [entry["split_points"] for entry in history if "split_points" in entry][-1]
        )

    def set_split_points(self, split_points: Iterable[str]) -> Commit:
        """Set region boundaries for future writes; a rewrite repartitions existing files."""
        points = normalize_split_points(split_points)
        return self.log.commit(
            f"regions-{storage.new_job_id()}", {}, split_points=points
        )

    def adopt(self, path: str, name: str) -> Commit:
        """Register ``VERSION_SCHEMA`` Parquet files in place as a load. They are never modified."""
        require_schema(
            self.spark.read.parquet(storage.escape_glob(path)), VERSION_SCHEMA
        )
        qualified_path = storage.qualify_path(self.spark, path)
        size_bytes = storage.total_bytes(self.spark, path)
        return self.log.commit(
            name, {CELLS: []}, adopted=qualified_path, cell_bytes=size_bytes
        )

    def upsert(
        self,
        load: Load,
        name: str | None = None,
        part_of: str | None = None,
        **details: Any,
    ) -> Commit:
        """Append a load without sorting it. Skip the write if ``name`` is already committed.

        Upserts with the same ``part_of``, such as a stream's micro-batches, rank as a single load,
        so their commit order doesn't determine the current version. The exception is a cell that
        another load wrote between them: there, the later parts supersede all earlier versions.
        """
        name = name or storage.new_job_id()
        if existing_commit := self.log.find(name):
            return existing_commit
        extra_columns = {"key_hour": key_hour(F.col("row_key"))}
        if part_of:
            # All parts are read in a single scan, which can't look up per-commit timestamps.
            extra_columns["written_at"] = from_epoch_millis(
                F.unix_millis(F.current_timestamp())
            )
        if load.together is None:
            datasets = load.datasets()
            datasets[CELLS] = datasets[CELLS].withColumns(extra_columns)
            folders = write_datasets(self.log.new_folder(), datasets)
        else:
            dataset_paths = write_partitioned(
                load.together.withColumns(extra_columns),
                self.log.new_folder(),
                DATASET_COLUMN,
            )
            folders = {CELLS: []} | {
                dataset: [path] for dataset, path in dataset_paths.items()
            }
        return self.commit(name, folders, load.resolved, part_of=part_of, **details)

    def rewrite(
        self,
        operation: str,
        transform: Callable[[DataFrame], DataFrame],
        resolved: bool = False,
    ) -> Commit:
        """Atomically replace all versions with ``transform(versions)``, sorted into regions.

        Concurrently committed loads are preserved. See :class:`Load` for ``resolved``.
        """
        snapshot = len(self.log.commits())
        path = f"{self.log.new_folder()}/{CELLS}"
        versions = transform(self.versions(snapshot))
        points = self.split_points
        with parallelize_small_writes(self.spark):
            write_sorted(versions, path, points)
        name = f"{operation}-{storage.new_job_id()}"
        return self.commit(
            name, {CELLS: [path]}, resolved, cut_at=points, replaces=snapshot
        )

    def keep_only(
        self,
        operation: str,
        filter_versions: Callable[[DataFrame], DataFrame],
        snapshot: int | None = None,
        side_data: Mapping[str, DataFrame] | None = None,
    ) -> Commit:
        """Run a filter-only :meth:`rewrite`, which preserves version order and needs no shuffle.

        Covers the commits up to ``snapshot`` (all by default) and also commits ``side_data``.
        """
        snapshot = len(self.log.commits()[:snapshot])
        live_commits = self.log.live(CELLS, snapshot)
        datasets = {
            CELLS: filter_versions(self.versions_in(live_commits)).drop(SPREAD_COLUMN),
            **(side_data or {}),
        }
        points, writers = None, {}
        if all(commit.details.get("cut_at") is not None for commit in live_commits):
            points = self.split_points
            writers[CELLS] = partial(write_by_region, split_points=points)
        folders = write_datasets(self.log.new_folder(), datasets, writers)
        resolved = [commit.details.get("resolved") for commit in live_commits] == [True]
        name = f"{operation}-{storage.new_job_id()}"
        return self.commit(name, folders, resolved, cut_at=points, replaces=snapshot)

    def commit(
        self,
        name: str,
        folders: Mapping[str, Sequence[str]],
        resolved: bool,
        **details: Any,
    ) -> Commit:
        """Commit output directories with the metadata that readers need to plan their merge."""
        size_bytes = sum(
            storage.total_bytes(self.spark, path) for path in folders.get(CELLS, ())
        )
        return self.log.commit(
            name, folders, resolved=resolved, cell_bytes=size_bytes, **details
        )

    def versions(self, as_of: int | None = None) -> DataFrame:
        """Return all stored versions as of commit ``as_of`` (the latest by default).

        Includes the cell columns, ``written_at``, the optional :class:`Load` columns,
        ``load_no`` and, for sorted files, ``key_hour``.
        """
        return self.versions_in(self.log.live(CELLS, as_of))

    def versions_between(self, start: str = "", stop: str = "") -> DataFrame:
        """Return versions with row keys in ``[start, stop)``; an empty string means unbounded.

        Scans of sorted loads are pruned to the region partitions that overlap the range.
        """
        return self.versions_in(self.log.live(CELLS), (start, stop))

    def versions_in(
        self, commits: Iterable[Commit], key_range: KeyRange = _FULL_KEY_RANGE
    ) -> DataFrame:
        """Return the versions added by the given commits."""
        history = self.log.commits()
        load_numbers = _assign_load_numbers(history)
        first_commit_numbers = {
            _get_writer_name(commit): commit.number for commit in reversed(history)
        }
        initial_commits, resumed_commits = [], []
        for commit in commits:
            is_resumed = (
                load_numbers[commit.number]
                > first_commit_numbers[_get_writer_name(commit)]
            )
            (resumed_commits if is_resumed else initial_commits).append(commit)
        versions = self._scan_runs(initial_commits, load_numbers, key_range)
        if not resumed_commits:
            return versions

        live_commits = self.log.live(CELLS)
        if resumed_commits[0] not in live_commits:
            live_commits = self.log.live(CELLS, resumed_commits[-1].number)
        min_commit_number = min(
            first_commit_numbers[_get_writer_name(commit)] for commit in resumed_commits
        )
        resumed_versions = self._scan_runs(resumed_commits, load_numbers, key_range)
        candidate_versions = self._scan_runs(
            [commit for commit in live_commits if commit.number >= min_commit_number],
            load_numbers,
            key_range,
        )
        return versions.union(
            merge_writer_runs(
                resumed_versions,
                prefilter_versions(candidate_versions, resumed_versions),
                self.load_name(),
            )
        )

    def current(self, as_of: int | None = None) -> DataFrame:
        """Return each cell's current version as of commit ``as_of`` (the latest by default).

        If one compaction or resolved load holds most of the table's bytes, its cells are
        shuffled only when necessary.
        """
        live_commits = self.log.live(CELLS, as_of)
        for base in live_commits:
            if base.details.get("resolved") and _has_majority_of_bytes(
                base, live_commits
            ):
                other_versions = self.versions_in(
                    commit for commit in live_commits if commit != base
                )
                return merge_current_cells(self.versions_in([base]), other_versions)
        return current_cells(self.versions_in(live_commits))

    def versions_around(self, load_commit: Commit) -> DataFrame:
        """Return versions as of a load's commit, covering at least the rows it wrote to."""
        live_commits = self.log.live(CELLS, load_commit.number)
        if _has_majority_of_bytes(load_commit, live_commits):
            return self.versions_in(live_commits)
        return prefilter_versions(
            self.versions_in(live_commits), self.versions_in([load_commit])
        )

    def cells(self) -> DataFrame:
        """Return the current value of every cell."""
        return self.current().select(*CELL_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the input quarantined by committed loads, with the rejection reason."""
        return self.log.read(REJECTS, REJECT_SCHEMA)

    def load_name(self) -> Column:
        """Return a column with the name of the load that wrote each version."""
        commits = self.log.commits()
        return self.by_load_no(
            {commit.number: _get_writer_name(commit) for commit in commits}
        )

    def by_load_no(self, labels: Mapping[int, str]) -> Column:
        """Return a column that maps ``load_no`` to its label, or null if it has none."""
        load_numbers = range(len(self.log.commits()) + 1)
        return F.get(
            text_array([labels.get(load_no) for load_no in load_numbers]), "load_no"
        )

    def _scan_runs(
        self,
        commits: list[Commit],
        load_numbers: Mapping[int, int],
        key_range: KeyRange,
    ) -> DataFrame:
        commits_by_load = defaultdict(list)
        for commit in commits:
            commits_by_load[load_numbers[commit.number]].append(commit)
        scans = [
            self._scan(load_no, load_commits, key_range)
            for load_no, load_commits in commits_by_load.items()
        ]
        versions = reduce(
            DataFrame.unionByName, scans or [self._scan(0, [], key_range)]
        )
        return (
            versions
            if key_range == _FULL_KEY_RANGE
            else versions.filter(in_key_range(*key_range))
        )

    def _folders(self, commit: Commit, key_range: KeyRange) -> list[str]:
        folders = self.log.folders(CELLS, [commit])
        points = commit.details.get("cut_at")
        if points is None or key_range == _FULL_KEY_RANGE:
            return folders
        first_region = bisect_right(points, key_range[0])
        last_region = bisect_left(points, key_range[1]) if key_range[1] else len(points)
        partition_names = {
            f"region={region}" for region in range(first_region, last_region + 1)
        }
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in partition_names.intersection(
                storage.list_names(self.spark, folder)
            )
        ]

    def _scan(
        self, load_no: int, commits: list[Commit], key_range: KeyRange
    ) -> DataFrame:
        external_paths = [
            commit.details["adopted"]
            for commit in commits
            if "adopted" in commit.details
        ]
        paths = [
            *external_paths,
            *(path for commit in commits for path in self._folders(commit, key_range)),
        ]
        committed_at = commits[0].committed_at if commits else None
        defaults = {
            "written_at": F.lit(committed_at).cast("timestamp_ntz"),
            "load_no": F.lit(load_no),
            "origin": F.lit(""),
            "seq": epoch_micros(F.col("written_at")),
            "writes": F.lit(1),
        }
        columns = {
            name: F.coalesce(name, default) for name, default in defaults.items()
        }

        def read_versions(spark: SparkSession) -> DataFrame:
            stored_versions = storage.read_parquet(spark, paths, STORED_SCHEMA)
            return stored_versions.withColumns(
                {**columns, SPREAD_COLUMN: F.col("_metadata.row_index")}
            )

        if key_range != _FULL_KEY_RANGE:
            return read_versions(self.spark)
        size_bytes = sum(commit.details["cell_bytes"] for commit in commits)
        return storage.read_with_small_splits(self.spark, size_bytes, read_versions)


def _get_writer_name(commit: Commit) -> str:
    return commit.details.get("part_of") or commit.name


def _assign_load_numbers(commits: Sequence[Commit]) -> dict[int, int]:
    """Map commit numbers to ``load_no``; a writer's consecutive loads share the first's number."""
    load_numbers, run_start = {}, None
    for commit in commits:
        load_numbers[commit.number] = commit.number
        if CELLS in commit.folders and not commit.replaces:
            if not run_start or _get_writer_name(run_start) != _get_writer_name(commit):
                run_start = commit
            load_numbers[commit.number] = run_start.number
    return load_numbers


def _has_majority_of_bytes(commit: Commit, live_commits: Sequence[Commit]) -> bool:
    return 2 * commit.details["cell_bytes"] > sum(
        c.details["cell_bytes"] for c in live_commits
    )
