"""Temporary tables in shared scratch space, for running jobs without modifying the data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from logcells.functions.keys import SALTS
from logcells.operators.regions import get_split_points
from logcells.sinks.cell_table import CellTable
from logcells.sources.datasets import dataset_path, read_dataset
from logcells.storage import scratch_folder


def empty_table(spark: SparkSession, split_points: Iterable[str] = SALTS) -> CellTable:
    """Create an empty table in scratch space."""
    return CellTable.create(spark, scratch_folder(spark, "table"), split_points)


def create_stored_table(
    spark: SparkSession,
    data_dir: str,
    split_points: Iterable[str] = SALTS,
    dataset: str = "stored_cells",
) -> CellTable:
    """Create a table whose first load, named ``stored``, references ``dataset`` without copying."""
    table = empty_table(spark, split_points)
    table.adopt(dataset_path(data_dir, dataset), name="stored")
    return table


def read_store_split_points(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the split points from the folder's ``store_regions`` dataset."""
    return get_split_points(read_dataset(spark, data_dir, "store_regions"))
