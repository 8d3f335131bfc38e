"""Bulk loading: stage cells as sorted files, then publish the files atomically."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logcells import storage
from logcells.errors import IncompleteStagingError
from logcells.schema import CELL_SCHEMA
from logcells.sinks.cell_table import (
    CELLS,
    REJECT_SCHEMA,
    REJECTS,
    STORED_SCHEMA,
    CellTable,
    Load,
)
from logcells.sinks.commit_log import Commit, CommitLog, write_datasets
from logcells.sinks.sorted_files import (
    parallelize_small_writes,
    write_by_region,
    write_sorted,
)

# Limits the work lost to an interrupted publish to about a terabyte of staged files.
FILES_PER_STEP = 10_000

_MANIFEST_FILE = "_staged.json"


@dataclass(frozen=True)
class StagedLoad:
    """A fully written staging folder. ``sizes`` maps each dataset to its size in bytes."""

    spark: SparkSession
    folder: str
    job_id: str
    split_points: Sequence[str] | None
    sizes: dict[str, int]
    resolved: bool

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> StagedLoad:
        """Open a previous run's staging folder. Raise if it is incomplete or missing files."""
        if not storage.exists(spark, folder):
            raise FileNotFoundError(f"no such staging folder: {folder}")
        manifest = storage.read_text(spark, f"{folder}/{_MANIFEST_FILE}")
        if manifest is None:
            raise IncompleteStagingError(f"staging into {folder} never finished")
        staged = cls(spark, storage.qualify_path(spark, folder), **json.loads(manifest))
        for dataset, expected_size in staged.sizes.items():
            path = staged.path(dataset)
            if (
                not storage.exists(spark, path)
                or storage.total_bytes(spark, path) != expected_size
            ):
                raise IncompleteStagingError(f"{path} has changed since it was staged")
        return staged

    def path(self, dataset: str) -> str:
        """Return the path of a staged dataset."""
        return f"{self.folder}/{dataset}"

    def cells(self) -> DataFrame:
        """Read the cells as stored in the staged files."""
        return storage.read_parquet(self.spark, [self.path(CELLS)], CELL_SCHEMA)

    def rejects(self) -> DataFrame:
        """Read the quarantined input rows with their rejection reasons."""
        paths = [self.path(REJECTS)] if REJECTS in self.sizes else []
        return storage.read_parquet(self.spark, paths, REJECT_SCHEMA)


def stage(
    load: Load, staging_root: str, split_points: Sequence[str] | None = None
) -> StagedLoad:
    """Write a load as sorted files to a new folder named by a unique job id, without publishing.

    The manifest is written last, so it serves as the completion marker.
    """
    spark = load.cells.sparkSession
    job_id = storage.new_job_id()
    folder = storage.qualify_path(spark, f"{staging_root}/{job_id}")
    write_cells = partial(
        write_sorted, split_points=split_points, ranged=load.ranged, tasks=load.tasks
    )
    with parallelize_small_writes(spark):
        outputs = write_datasets(folder, load.datasets(), {CELLS: write_cells})
    sizes = {
        dataset: storage.total_bytes(spark, path) for dataset, [path] in outputs.items()
    }
    manifest = {
        "job_id": job_id,
        "split_points": split_points,
        "sizes": sizes,
        "resolved": load.resolved,
    }
    storage.create_text_atomically(
        spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest)
    )
    return StagedLoad(spark, folder, **manifest)


def stage_for_table(table: CellTable, load: Load) -> StagedLoad:
    """Stage a load in a table's data root, partitioned by region, so publishing moves no data."""
    return stage(load, table.log.data_root, table.split_points)


def publish(
    staged: StagedLoad,
    table: CellTable,
    name: str | None = None,
    *,
    files_per_step: int = FILES_PER_STEP,
    on_step: Callable[[int, int], None] | None = None,
) -> Commit:
    """Atomically commit a staged load to a table. This operation is idempotent.

    Files staged outside the table, or not aligned with its current regions, are first copied in
    and split at region boundaries. The copy is checkpointed, so a restart skips completed steps;
    ``on_step(done, total)`` is called after each step.
    """
    for commit in table.log.commits():
        if commit.details.get("staged_as") == staged.job_id:
            return commit
    split_points = table.split_points
    is_aligned = staged.split_points is not None and set(split_points) <= set(
        staged.split_points
    )
    if is_aligned and staged.folder.startswith(f"{table.log.data_root}/"):
        split_points = staged.split_points
        folders = {dataset: [staged.path(dataset)] for dataset in staged.sizes}
    else:
        folders = _copy_into_regions(
            staged, table, split_points, files_per_step, on_step
        )
    return table.commit(
        name or staged.job_id,
        folders,
        staged.resolved,
        cut_at=split_points,
        staged_as=staged.job_id,
    )


def bulk_load(table: CellTable, load: Load, name: str | None = None) -> Commit:
    """Stage and publish a load, or return the existing commit if ``name`` is already committed."""
    if name and (existing_commit := table.log.find(name)):
        return existing_commit
    return publish(stage_for_table(table, load), table, name)


def _copy_into_regions(
    staged: StagedLoad,
    table: CellTable,
    split_points: Sequence[str],
    files_per_step: int,
    on_step: Callable[[int, int], None] | None,
) -> dict[str, list[str]]:
    """Copy staged files by region. Each covers a contiguous key range, so no shuffle is needed."""
    spark = table.spark
    names = storage.list_names(spark, staged.path(CELLS))
    paths = [
        f"{staged.path(CELLS)}/{name}"
        for name in names
        if not name.startswith(("_", "."))
    ]
    step_offsets = range(0, max(len(paths), 1), files_per_step)

    # Reuse a previous attempt's checkpoint only if it used the same file batches and split points.
    layout_hash = hashlib.sha256(
        json.dumps([split_points, files_per_step]).encode()
    ).hexdigest()
    progress = CommitLog(
        spark, f"{table.log.data_root}/{staged.job_id}-{layout_hash[:16]}"
    )
    for step, offset in enumerate(step_offsets, 1):
        if progress.find(f"step-{step}"):
            continue
        step_paths = paths[offset : offset + files_per_step]
        datasets = {CELLS: storage.read_in_splits(spark, step_paths, STORED_SCHEMA)}
        if step == 1:
            for dataset in staged.sizes.keys() - {CELLS}:
                datasets[dataset] = spark.read.parquet(
                    storage.escape_glob(staged.path(dataset))
                )
        writers = {CELLS: partial(write_by_region, split_points=split_points)}
        progress.commit(
            f"step-{step}", write_datasets(progress.new_folder(), datasets, writers)
        )
        if on_step:
            on_step(step, len(step_offsets))
    return {
        dataset: progress.folders(dataset, progress.live(dataset))
        for dataset in staged.sizes
    }
