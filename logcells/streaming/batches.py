"""Exactly-once micro-batch writes to datasets tracked by a commit log."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logcells.sinks.commit_log import CommitLog, write_partitioned, write_datasets
from logcells.sources.streams import reject_unsupported_files
from logcells.storage import read_parquet, scratch_scope

# A merged dataset is compacted into a single part once it has this many parts.
FOLD_AT_PARTS = 32


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every ``interval`` (e.g. "1 minute"); if unset, process available data and stop."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def for_each_batch_once(
    stream: DataFrame,
    log: CommitLog,
    name: str,
    process_batch: Callable[[DataFrame, str], Any],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, commit_name)`` for each micro-batch.

    The callback must commit under ``commit_name``. On restart, Spark replays its last batch with
    the same ID and rows, and the batch is skipped if already committed. The checkpoint is stored
    inside the table so that the two cannot be mismatched.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        commit_name = f"{name}-batch-{batch_id}"
        if not log.find(commit_name):
            reject_unsupported_files(stream)
            with scratch_scope():
                process_batch(batch_df, commit_name)

    reject_unsupported_files(stream)
    writer = stream.writeStream.option(
        "checkpointLocation", f"{log.root}/_streams/{name}"
    )
    return with_trigger(writer.foreachBatch(process_if_uncommitted), interval).start()


@dataclass(frozen=True)
class MergedDataset:
    """A merge-on-read dataset: each batch appends partial results, which ``merge`` combines.

    ``merge`` must return the same result regardless of how its input was split or pre-merged.
    """

    log: CommitLog
    name: str
    schema: str | StructType
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the merged results of all committed batches."""
        return self.merge(self.log.read(self.name, self.schema))

    def add(self, df: DataFrame, commit_name: str) -> None:
        """Commit a batch's results and compact the dataset if needed."""
        self.log.commit(
            commit_name, write_datasets(self.log.new_folder(), {self.name: df})
        )
        self.fold_if_due(commit_name)

    def fold_if_due(self, commit_name: str) -> None:
        """Compact the parts into one if there are at least :data:`FOLD_AT_PARTS` of them."""
        parts = self.log.live(self.name)
        if len(parts) >= FOLD_AT_PARTS:
            merged = self.merge(self.log.read(self.name, self.schema, parts))
            folders = write_datasets(self.log.new_folder(), {self.name: merged})
            self.log.commit(
                f"{commit_name}-fold-{self.name}", folders, replaces=parts[-1].number
            )


@dataclass(frozen=True)
class DailyDataset:
    """One :class:`MergedDataset` per integer ``day`` partition, so unaffected days are skipped."""

    log: CommitLog
    name: str
    schema: str | StructType
    merge: Callable[[DataFrame], DataFrame]

    def write(self, df: DataFrame) -> dict[int, str]:
        """Stage one folder per day. Pass the result to :meth:`folders` to build the commit."""
        paths_by_day = write_partitioned(
            df.hint("rebalance", "day"), self.log.new_folder(), "day"
        )
        return {int(day): path for day, path in paths_by_day.items()}

    def folders(self, paths_by_day: dict[int, str]) -> dict[str, list[str]]:
        """Return the dataset-to-folders mapping needed to commit the staged partitions."""
        return {self.of_day(day).name: [path] for day, path in paths_by_day.items()}

    def of_day(self, day: int) -> MergedDataset:
        """Return the dataset for a single day's partition."""
        return MergedDataset(self.log, f"{self.name}@{day}", self.schema, self.merge)

    def parts(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the committed, unmerged rows for ``days``, or for all days by default."""
        if days is None:
            all_names = (
                name for commit in self.log.commits() for name in commit.folders
            )
            names = {name for name in all_names if name.startswith(f"{self.name}@")}
        else:
            names = {self.of_day(day).name for day in days}
        paths = [
            path
            for name in names
            for path in self.log.folders(name, self.log.live(name))
        ]
        return read_parquet(self.log.spark, paths, self.schema)
