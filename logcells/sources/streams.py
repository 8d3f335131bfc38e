"""Structured Streaming file sources.

A file must be complete when it appears under its final name. A backlog is processed in
micro-batches with a bounded number of files each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcells import storage
from logcells.sources import log_files

FILES_PER_BATCH = 1_000


def log_stream(
    spark: SparkSession,
    folder: str,
    suffix: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from the text files under ``folder`` whose names end in ``suffix``.

    See :func:`reject_unsupported_files` for the paths that a stream cannot read.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **log_files.scan_options([suffix])
    )
    text = reader.text(storage.escape_glob(folder))
    root = storage.qualify_path(spark, folder)
    lines = log_files.to_log_lines(text, root)
    return lines.withMetadata("file_path", {"log_folder": root, "suffix": suffix})


def reject_unsupported_files(stream: DataFrame) -> None:
    """Raise if a :func:`log_stream` folder contains a log file that Spark would skip or fail on."""
    for source in (
        field.metadata for field in stream.schema if "log_folder" in field.metadata
    ):
        files = log_files.LogFiles(
            stream.sparkSession, source["log_folder"], source["suffix"]
        )
        if unsupported := files.unusual_paths():
            raise ValueError(
                f"a stream can't read {len(unsupported)} files below {files.root}, such as "
                f"{min(unsupported)}; rename them, or load them in a batch"
            )


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files that collectors write to ``folder``."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(storage.escape_glob(folder))
