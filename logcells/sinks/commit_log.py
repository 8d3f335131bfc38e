"""Commit multiple Parquet directories atomically.

Spark commits one output directory at a time, but a load has several outputs (cells, rejected lines,
the list of ingested files) that must become visible together. Each job therefore writes to a unique
directory, then adds a small numbered manifest listing its outputs. Readers rely only on these
manifests, so partial output from an aborted job is never read and nothing is modified in place.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from logcells import storage
from logcells.errors import ConcurrentRewriteError
from logcells.session import default_settings

COMPRESSION = "snappy"

# Partition column that identifies a row's dataset when several are written in one pass.
DATASET_COLUMN = "dataset"

# Each group of this many commits is also copied into one pack file, so that a long streaming log
# can be loaded in few reads.
COMMITS_PER_PACK = 250


@dataclass(frozen=True)
class Commit:
    """An atomic log entry. For each dataset it lists, it supersedes commits up to ``replaces``."""

    number: int
    name: str
    committed_at: str
    folders: dict[str, list[str]]
    replaces: int
    details: dict[str, Any]


class CommitLog:
    """The commit log stored under ``root``.

    Concurrent writers are safe on filesystems where a rename fails if the destination exists,
    such as HDFS. Elsewhere, run one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.data_root = f"{self.root}/data"
        self._commits: tuple[Commit, ...] = ()

    def commits(self) -> tuple[Commit, ...]:
        """Return all commits, oldest first, including any added by other jobs since the last read."""
        history = list(self._commits)
        while (text := self._read_from(len(history) + 1)) is not None:
            history += [Commit(**json.loads(line)) for line in text.split("\n")]
        self._commits = commits = tuple(history)
        return commits

    def find(self, name: str) -> Commit | None:
        """Return the commit with the given name, or None if there is none."""
        return next((commit for commit in self.commits() if commit.name == name), None)

    def live(self, dataset: str, as_of: int | None = None) -> list[Commit]:
        """Return a dataset's non-superseded commits as of commit ``as_of`` (the latest by default)."""
        dataset_commits = [
            commit for commit in self.commits()[:as_of] if dataset in commit.folders
        ]
        superseded_through = max(
            (commit.replaces for commit in dataset_commits), default=0
        )
        return [
            commit for commit in dataset_commits if commit.number > superseded_through
        ]

    def folders(self, dataset: str, commits: Sequence[Commit]) -> list[str]:
        """Return the full paths that ``commits`` list for a dataset."""
        return [
            f"{self.root}/{folder}"
            for commit in commits
            for folder in commit.folders[dataset]
        ]

    def read(
        self, dataset: str, schema: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read a dataset's current snapshot, or only the data added by ``commits``."""
        selected_commits = self.live(dataset) if commits is None else commits
        return storage.read_parquet(
            self.spark, self.folders(dataset, selected_commits), schema
        )

    def new_folder(self) -> str:
        """Return a unique output path for the next commit's datasets."""
        return f"{self.data_root}/{storage.new_job_id()}"

    def commit(
        self,
        name: str,
        folders: Mapping[str, Sequence[str]],
        replaces: int = 0,
        **details: Any,
    ) -> Commit:
        """Commit ``folders`` (keyed by dataset, all under the root). Idempotent per ``name``."""
        relative_paths = {
            dataset: [self._relative(path) for path in paths]
            for dataset, paths in folders.items()
        }
        while True:
            history = self.commits()
            for existing in history:
                if existing.name == name:
                    return existing
                is_concurrent_rewrite = (
                    existing.replaces and existing.number > replaces > 0
                )
                if is_concurrent_rewrite and existing.folders.keys() & folders.keys():
                    raise ConcurrentRewriteError(
                        f"{existing.name} rewrote {self.root} during {name}"
                    )
            now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
            commit = Commit(
                len(history) + 1, name, now, relative_paths, replaces, details
            )
            if self._write([commit], "json"):
                self._commits = updated_history = (*history, commit)
                if commit.number % COMMITS_PER_PACK == 0:
                    self._write(updated_history[-COMMITS_PER_PACK:], "pack")
                return commit

    def unused_folders(self) -> list[str]:
        """List unreferenced job directories (superseded or uncommitted) without deleting them."""
        datasets = {dataset for commit in self.commits() for dataset in commit.folders}
        referenced_names = {
            folder.removeprefix(f"{self.data_root}/").split("/")[0]
            for dataset in datasets
            for folder in self.folders(dataset, self.live(dataset))
        }
        names = storage.list_names(self.spark, self.data_root)
        return [
            f"{self.data_root}/{name}" for name in names if name not in referenced_names
        ]

    def _relative(self, path: str) -> str:
        if not path.startswith(f"{self.root}/"):
            raise ValueError(f"{path} is not below {self.root}")
        return path.removeprefix(f"{self.root}/")

    def _read_from(self, number: int) -> str | None:
        """Read the pack starting at ``number``, or else that single commit, as JSON Lines text."""
        is_pack_start = (number - 1) % COMMITS_PER_PACK == 0
        pack = is_pack_start and storage.read_text(
            self.spark, self._path(number, "pack")
        )
        return pack or storage.read_text(self.spark, self._path(number, "json"))

    def _write(self, commits: Sequence[Commit], extension: str) -> bool:
        text = "\n".join(json.dumps(asdict(commit)) for commit in commits)
        return storage.create_text_atomically(
            self.spark, self._path(commits[0].number, extension), text
        )

    def _path(self, number: int, extension: str) -> str:
        return f"{self.root}/_commits/{number:012d}.{extension}"


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet with row groups sized to fit input splits. ``path`` must not exist yet."""
    writer = rows.write.option("parquet.block.size", storage.ROW_GROUP_BYTES)
    writer.partitionBy(list(partition_by)).parquet(path, compression=COMPRESSION)


def write_partitioned(rows: DataFrame, path: str, column: str) -> dict[str, str]:
    """Write rows partitioned by ``column`` in one pass; return paths by partition value string."""
    # Concurrent output writers let tasks skip sorting by the partition column.
    with default_settings(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 4}
    ):
        write_parquet(rows, path, [column])
    name_parts = (
        name.partition("=") for name in storage.list_names(rows.sparkSession, path)
    )
    return {
        value: f"{path}/{column}={value}"
        for name, _, value in name_parts
        if name == column
    }


def write_datasets(
    folder: str,
    datasets: Mapping[str, DataFrame],
    writers: Mapping[str, Callable[[DataFrame, str], None]] | None = None,
) -> dict[str, list[str]]:
    """Write each dataset to a subdirectory named after it, concurrently so the jobs share cores.

    ``writers`` overrides :func:`write_parquet` per dataset. Returns the directories to commit.
    """
    with ThreadPoolExecutor() as pool:
        futures = []
        for name, rows in datasets.items():
            write = (writers or {}).get(name, write_parquet)
            inherit_job_group = inheritable_thread_target(rows.sparkSession)
            futures.append(
                pool.submit(inherit_job_group(write), rows, f"{folder}/{name}")
            )
    for future in futures:
        future.result()
    return {name: [f"{folder}/{name}"] for name in datasets}
