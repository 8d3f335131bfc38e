"""Read text log files from nested folders.

Files are selected by a case-sensitive suffix match on the file name. Spark's reader skips paths
with a component that starts with ``_`` or ``.``, and fails on some paths that contain a colon.
Python tasks read those files in byte ranges instead.
"""

from __future__ import annotations

import codecs
import io
import os.path
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells import storage
from logcells.functions.times import from_epoch_millis
from logcells.session import default_settings
from logcells.storage import open_in_task

JSON_SUFFIX = ".log"
PIPE_SUFFIX = "log"

LISTING_SCHEMA = "file_path string, file_bytes bigint, modified_at timestamp_ntz"

RANGE_BYTES = 64 << 20

# A task that shuffles parsed lines buffers its entire split, at over twice the raw text size.
TEXT_SPLIT_BYTES = 32 << 20

# Matches relative paths that need the Python fallback reader.
_UNSUPPORTED_PATH_PATTERN = r"(^|/)[._]|:|\._COPYING_"
_ROWS_PER_BATCH = 20_000


def balanced_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily balance input splits by size, up to :data:`TEXT_SPLIT_BYTES` per task.

    Spark's default file open cost of 4 MB can put all of a folder's large files in one task.
    Parsing dominates the cost of reading logs, so splits should depend on file size alone.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.files.maxPartitionBytes": TEXT_SPLIT_BYTES,
    }
    return default_settings(spark, settings)


class LogFiles:
    """A set of log files, discovered under one or more folders or listed explicitly.

    ``file_path`` columns are relative to ``root``, which defaults to the deepest common folder of
    ``paths``. A missing or unreadable path raises an error; a folder with no matches has no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        suffixes: str | Sequence[str],
        root: str | None = None,
    ) -> None:
        self.spark = spark
        self.paths = [paths] if isinstance(paths, str) else list(paths)
        self.suffixes = [suffixes] if isinstance(suffixes, str) else list(suffixes)
        if not self.paths:
            raise ValueError("name at least one folder or file")
        self.root = (
            storage.qualify_path(spark, root)
            if root
            else _common_folder(spark, self.paths)
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, suffix: str) -> LogFiles:
        """Return the log files under a single folder."""
        if not isinstance(folder, str):
            raise TypeError(f"expected exactly one log folder, got {folder!r}")
        if not storage.is_folder(spark, folder):
            raise FileNotFoundError(f"no such log folder: {folder}")
        return cls(spark, folder, suffix, root=folder)

    def only(self, file_paths: Sequence[str]) -> LogFiles:
        """Select a subset of the files by relative path, without opening the others."""
        paths = [f"{self.root}/{file_path}" for file_path in file_paths]
        return LogFiles(self.spark, paths, self.suffixes, self.root)

    def count(self) -> int:
        """Return the number of files, including empty ones."""
        return self._census[0]

    def unusual_paths(self) -> list[str]:
        """Return the paths that Spark's batch and streaming readers would skip or fail on."""
        return [self._relative_path(file.path) for file in self._census[1]]

    def listing(self) -> DataFrame:
        """List each non-empty file's path, size and UTC modification time without reading it."""
        return self._every_file().filter(F.col("file_bytes") > 0)

    def lines(self) -> DataFrame:
        """Read ``file_path``, ``raw_line`` and ``position`` rows; see :func:`with_positions`."""
        supported = [
            storage.escape_glob(path)
            for path in self._tops
            if not self._is_unusual(path)
        ]
        with storage.one_listing_task_per_core(self.spark):
            text = self.spark.read.options(**scan_options(self.suffixes)).text(
                supported
            )
        lines = to_log_lines(text, self.root)
        if unsupported := self._census[1]:
            lines = lines.filter(~F.col("file_path").rlike(_UNSUPPORTED_PATH_PATTERN))
            lines = lines.union(self._lines_by_range(unsupported))
        return with_positions(lines)

    def sizes(self) -> DataFrame:
        """Count lines and bytes (excluding line endings) per file and matching suffix."""
        all_files = self._every_file().select("file_path")
        lines = self.lines().select(
            "file_path", F.octet_length("raw_line").alias("bytes")
        )
        sizes = (
            lines.unionByName(all_files, allowMissingColumns=True)
            .groupBy("file_path")
            .agg(
                F.count("bytes").alias("line_count"),
                F.coalesce(F.sum("bytes"), F.lit(0)).alias("byte_count"),
            )
        )
        matches = F.filter(
            F.lit(self.suffixes), lambda end: F.col("file_path").endswith(end)
        )
        return sizes.select(F.explode(matches).alias("suffix"), "*")

    @cached_property
    def _tops(self) -> list[str]:
        """The fully qualified input paths, excluding any nested under another input path."""
        paths = {storage.qualify_path(self.spark, path) for path in self.paths}
        return sorted(
            path
            for path in paths
            if paths.isdisjoint(
                path[: slash.start()] for slash in re.finditer("/", path)
            )
        )

    @cached_property
    def _census(self) -> tuple[int, list[storage.StoredFile]]:
        """The total file count and the files whose paths Spark's reader does not support."""
        count, unsupported = 0, []
        for count, file in enumerate(self._walk(), 1):
            if self._is_unusual(file.path):
                unsupported.append(file)
        return count, unsupported

    def _walk(self) -> Iterator[storage.StoredFile]:
        files = (file for path in self._tops for file in storage.walk(self.spark, path))
        return (file for file in files if file.path.endswith(tuple(self.suffixes)))

    def _relative_path(self, path: str) -> str:
        return path[len(self.root.rstrip("/")) + 1 :]

    def _is_unusual(self, path: str) -> bool:
        return bool(re.search(_UNSUPPORTED_PATH_PATTERN, self._relative_path(path)))

    def _every_file(self) -> DataFrame:
        modified_at = from_epoch_millis(F.col("millis")).alias("modified_at")
        return self._as_table(self._walk()).select(
            "file_path", "file_bytes", modified_at
        )

    def _as_table(self, files: Iterable[storage.StoredFile]) -> DataFrame:
        """Build a DataFrame of file metadata, staged in scratch storage in bounded batches."""
        folder = storage.scratch_folder(self.spark, "listing")
        rows = (file._replace(path=self._relative_path(file.path)) for file in files)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            table = pa.table(
                list(zip(*chunk)), names=["file_path", "file_bytes", "millis"]
            )
            self.spark.createDataFrame(table).coalesce(1).write.parquet(
                folder, mode="append"
            )
        schema = "file_path string, file_bytes bigint, millis bigint"
        return storage.read_parquet(self.spark, [folder], schema)

    def _lines_by_range(self, files: Sequence[storage.StoredFile]) -> DataFrame:
        root, range_bytes = self.root, RANGE_BYTES

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_path, offset in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                lines = _read_lines_in_range(
                    f"{root}/{file_path}", offset, offset + range_bytes
                )
                while chunk := list(islice(lines, _ROWS_PER_BATCH)):
                    columns = [[file_path] * len(chunk), chunk, [offset] * len(chunk)]
                    yield pa.record_batch(columns, names=["file_path", "line", "block"])

        offsets = F.explode(
            F.sequence(F.lit(0), "file_bytes", F.lit(range_bytes))
        ).alias("block")
        return (
            self._as_table(files)
            .select("file_path", offsets)
            .repartition(sum(file.size for file in files) // range_bytes + 1)
            .mapInArrow(read_ranges, "file_path string, line binary, block bigint")
            .select(
                "file_path", F.make_valid_utf8(F.col("line").cast("string")), "block"
            )
        )


def scan_options(suffixes: Sequence[str]) -> dict[str, str]:
    """Return reader options that recursively select files ending in one of ``suffixes``."""
    glob_pattern = "*{" + ",".join(map(storage.escape_glob, suffixes)) + "}"
    return {"recursiveFileLookup": "true", "pathGlobFilter": glob_pattern}


def to_log_lines(text: DataFrame, root: str) -> DataFrame:
    """Project a text scan to ``file_path``, ``raw_line`` and the ``block`` byte offset.

    Paths are relative to ``root``. Invalid UTF-8 is replaced with U+FFFD so that it cannot break
    downstream readers of the cells.
    """
    return text.select(
        _relative(F.col("_metadata.file_path"), root).alias("file_path"),
        F.make_valid_utf8("value").alias("raw_line"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that orders lines within a file. Call this before any shuffle.

    Large files are read in blocks by multiple tasks. ``position.block`` is the block's byte offset,
    and ``position.line`` increases by one per line within a block.
    """
    position = F.struct("block", F.monotonically_increasing_id().alias("line"))
    return lines.withColumn("position", position).drop("block")


def with_numbered_positions(lines: DataFrame) -> DataFrame:
    """Like :func:`with_positions`, but use a sequential ``line_id`` and a null block offset."""
    block = F.lit(None).cast("bigint").alias("block")
    return lines.withColumn("position", F.struct(block, F.col("line_id").alias("line")))


def _read_lines_in_range(uri: str, start: int, end: int) -> Iterator[bytes]:
    """Yield the lines that begin in the byte range ``(start, end]``, as Spark does for a split.

    The first range also includes the first line, with any byte order mark removed.
    """
    fs, path = open_in_task(uri)
    with fs.open_input_file(path) as file:
        file.seek(start)
        # Latin-1 maps each byte to one character. LF, CR and CRLF all terminate a line.
        reader = io.TextIOWrapper(file, "latin-1", newline="")
        offset = start + len(reader.readline()) if start else 0
        while offset <= end and (line := reader.readline().encode("latin-1")):
            yield line.removeprefix(b"" if offset else codecs.BOM_UTF8).rstrip(b"\r\n")
            offset += len(line)


def _relative(uri: Column, root: str) -> Column:
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    path = F.when(uri.contains("%"), decoded).otherwise(uri)
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2))


def _common_folder(spark: SparkSession, paths: Sequence[str]) -> str:
    folders = []
    for path in paths:
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"no such log folder or file: {path}")
        parts = storage.qualify_path(spark, path).split("/")
        folders.append(parts if storage.is_folder(spark, path) else parts[:-1])
    common_prefix = os.path.commonprefix(folders)
    if not common_prefix:
        raise ValueError("the paths of one scan must be on one file system")
    return "/".join(common_prefix)
