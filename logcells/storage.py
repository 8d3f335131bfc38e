"""Utilities for paths, marker files and scratch storage on any file system that Spark supports."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logcells.session import default_settings

# A cell takes about 5 bytes in Parquet but 200 in a sort, so Spark's 128 MB splits are too large.
SPLIT_BYTES = 8 << 20
ROW_GROUP_BYTES = SPLIT_BYTES // 2

_SCRATCH_SETTING = "spark.checkpoint.dir"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Without this, a query's shuffle files stay on executor disks until a later garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class StoredFile(NamedTuple):
    """A file's fully qualified path, size in bytes and modification time."""

    path: str
    size: int
    modified_millis: int


def new_job_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, path: str) -> Iterator[StoredFile]:
    """Yield all files at or under ``path``, including hidden ones. Raise on unreadable folders.

    Uses Arrow for the file systems it supports, since Hadoop needs several JVM calls per file.
    """
    path = qualify_path(spark, path)
    try:
        arrow_fs, arrow_path = open_in_task(path)
    except (ArrowException, OSError):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        stack = [fs.getFileStatus(hadoop_path)]
        while stack:
            if (status := stack.pop()).isDirectory():
                stack += fs.listStatus(status.getPath())
            else:
                yield StoredFile(
                    str(status.getPath()), status.getLen(), status.getModificationTime()
                )
        return
    stack = [arrow_fs.get_file_info(arrow_path)]
    while stack:
        if (info := stack.pop()).type == FileType.Directory:
            stack += arrow_fs.get_file_info(FileSelector(info.path))
        elif info.is_file:
            yield StoredFile(
                path + info.path.removeprefix(arrow_path),
                info.size,
                info.mtime_ns // 10**6,
            )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file atomically by renaming a temp file. Return False if ``path`` exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return True
    fs.delete(temp_path, False)
    if not fs.exists(target_path):
        raise OSError(f"could not create {path}")
    return False


def open_in_task(path: str) -> tuple[FileSystem, str]:
    """Return an Arrow file system and path for use in Python workers, which have no JVM."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def one_listing_task_per_core(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of Spark's default of one per folder."""
    return default_settings(
        spark, {_LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read all Parquet files under zero or more ``paths``. Missing columns are read as null."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    with one_listing_task_per_core(spark):
        return reader.parquet(*map(escape_glob, paths))


def read_with_small_splits(
    spark: SparkSession, size: int, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` so that its ``size`` bytes of input use splits of about :data:`SPLIT_BYTES`.

    Spark plans splits at execution time, using the config of the session that created the scan.
    Large inputs are therefore opened in a separate session and shared through a global temp view.
    The result stays lazy and the caller's config is unchanged.
    """
    num_splits = size // SPLIT_BYTES + 1
    if num_splits <= spark.sparkContext.defaultParallelism:
        return read(spark)
    read_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            read_session.conf.set(key, value)
    read_session.conf.set("spark.sql.files.minPartitionNum", num_splits)
    read_session.conf.set("spark.sql.files.openCostInBytes", SPLIT_BYTES // 256)
    view_name = f"splits_{uuid.uuid4().hex}"
    read(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_in_splits(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Run :func:`read_parquet` via :func:`read_with_small_splits`, ahead of a sort or shuffle."""
    size = sum(total_bytes(spark, path) for path in paths)
    return read_with_small_splits(
        spark, size, lambda session: read_parquet(session, paths, schema)
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the cluster's shared checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at Spark shutdown.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_SCRATCH_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logcells-"))
        root = sc.getCheckpointDir()
    fs, folder = _get_fs_and_path(spark, f"{root}/{label}-{new_job_id()}")
    fs.mkdirs(folder)
    if scope := _scope.get():
        scope.callback(fs.delete, folder, True)
    else:
        fs.deleteOnExit(folder)
    return fs.makeQualified(folder).toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch folders on exit, so long-running jobs don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, label: str, small_splits: bool = False) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss.

    Set ``small_splits`` for highly compressible data such as cells.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    options = {"parquet.block.size": ROW_GROUP_BYTES} if small_splits else {}
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**options).parquet(path)
    return (read_in_splits if small_splits else read_parquet)(spark, [path], df.schema)


def persist_in_scope(df: DataFrame) -> DataFrame:
    """Persist ``df`` on executor disks until the enclosing :func:`scratch_scope` exits.

    This is much cheaper than :func:`materialize` for nested data. Lost partitions are recomputed.
    """
    df = df.persist(StorageLevel.DISK_ONLY)
    if scope := _scope.get():
        scope.callback(df.unpersist)
    return df
