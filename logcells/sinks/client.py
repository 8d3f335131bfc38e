"""Send row writes to an external store through a caller-supplied client."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, suppress
from itertools import islice
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.functions.keys import SALTS
from logcells.operators.regions import PREFIX_BYTES, normalize_split_points
from logcells.schema import CELL_COLUMNS, COLUMN_FAMILY
from logcells.sinks.commit_log import COMPRESSION
from logcells.storage import exists, open_in_task, read_parquet, read_text

_WRITE_SCHEMA = "row_key string, col_family string, cells map<string,string>"
_RECORDED_DEFINITION_FILE = "_table.json"


class RowWrite(NamedTuple):
    """Column values to write together to one row, keyed by qualifier."""

    row_key: str
    col_family: str
    cells: dict[str, str]


class TableDefinition(NamedTuple):
    """A pre-split table. Keys that share ``prefix_bytes`` leading bytes stay in one region."""

    split_points: Sequence[str]
    col_family: str = COLUMN_FAMILY
    compression: str = COMPRESSION
    prefix_bytes: int = PREFIX_BYTES


class Client(Protocol):
    """A connection to one table in an external store."""

    def create_table(self, definition: TableDefinition) -> None:
        """Create the table, or raise if it exists. Only :func:`create_table` needs this."""

    def put(self, writes: Sequence[RowWrite]) -> None:
        """Persist all writes synchronously and in order, or raise on failure."""

    def close(self) -> None:
        """Release the connection."""


# Opens a client for the named table. It is pickled and called on the executors.
ClientFactory = Callable[[str], Client]


def create_table(
    client_factory: ClientFactory, table_name: str, split_points: Iterable[str] = SALTS
) -> None:
    """Create a table in the external store, by default with one region per salt."""
    with closing(client_factory(table_name)) as client:
        client.create_table(TableDefinition(normalize_split_points(split_points)))


def to_row_writes(cells: DataFrame) -> DataFrame:
    """Convert each cell to a single-column row write."""
    return cells.select(
        "row_key", F.create_map("qualifier", "cell_value").alias("cells")
    )


def deliver(
    writes: DataFrame,
    client_factory: ClientFactory,
    table_name: str,
    *,
    batch_size: int = 1_000,
    attempts: int = 3,
    backoff_seconds: float = 0.5,
) -> int:
    """Send writes (``row_key``, ``cells``) with at-least-once delivery and return their count.

    Each task sends its writes in order, in batches over one connection. A failed batch is retried
    on a new connection; after ``attempts`` failures the task fails, and eventually the job.
    """
    if attempts < 1 or batch_size < 1:
        raise ValueError("attempts and batch_size must be at least 1")

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent_count = 0
        with closing(
            _ReconnectingClient(
                lambda: client_factory(table_name), attempts, backoff_seconds
            )
        ) as client:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    client.send(_batch_to_writes(batch.slice(start, batch_size)))
                sent_count += len(batch)
        yield pa.RecordBatch.from_pydict({"sent": [sent_count]})

    counts = writes.select("row_key", "cells").mapInArrow(send_partition, "sent bigint")
    return counts.agg(F.sum("sent")).first()[0] or 0


def _batch_to_writes(batch: pa.RecordBatch) -> list[RowWrite]:
    """Convert a batch to row writes, column by column to avoid an Arrow scalar per string."""
    cell_maps = batch["cells"]
    offsets = cell_maps.offsets.to_numpy().tolist()
    entry_slice = slice(offsets[0], offsets[-1])
    entries = zip(
        _as_list(cell_maps.keys[entry_slice]), _as_list(cell_maps.items[entry_slice])
    )
    rows = zip(
        _as_list(batch["row_key"]), _as_list(cell_maps.is_valid()), offsets, offsets[1:]
    )
    writes = []
    for row_key, has_cells, start, end in rows:
        cells = dict(islice(entries, end - start))
        if len(cells) < end - start:
            raise KeyError(f"a write to {row_key!r} names a qualifier twice")
        writes.append(RowWrite(row_key, COLUMN_FAMILY, cells if has_cells else None))
    return writes


def _as_list(values: pa.Array) -> list:
    is_string_or_bool = values.type in (pa.string(), pa.large_string(), pa.bool_())
    return (
        values.to_numpy(zero_copy_only=False).tolist()
        if is_string_or_bool
        else values.to_pylist()
    )


class _ReconnectingClient:
    """A client wrapper that connects lazily and reconnects after a failure."""

    def __init__(
        self, connect: Callable[[], Client], attempts: int, backoff_seconds: float
    ):
        self._connect = connect
        self._attempts = attempts
        self._backoff_seconds = backoff_seconds
        self._client: Client | None = None

    def send(self, writes: Sequence[RowWrite]) -> None:
        for attempt in range(self._attempts):
            try:
                if self._client is None:
                    self._client = self._connect()
                self._client.put(writes)
                return
            except Exception:
                # An error from closing a broken connection would mask the original exception.
                with suppress(Exception):
                    self.close()
                if attempt + 1 == self._attempts:
                    raise
                time.sleep(self._backoff_seconds * 2**attempt)

    def close(self) -> None:
        client, self._client = self._client, None
        if client is not None:
            client.close()


class RecordingClient:
    """A dry-run client that records requests in a shared directory and needs no server.

    Pass ``functools.partial(RecordingClient, folder)`` as the client factory.
    """

    def __init__(self, folder: str, table_name: str) -> None:
        self._files, self._folder = open_in_task(f"{folder}/{table_name}")
        self._files.create_dir(self._folder)

    def create_table(self, definition: TableDefinition) -> None:
        """Save the table definition as a JSON file."""
        path = f"{self._folder}/{_RECORDED_DEFINITION_FILE}"
        if self._files.get_file_info(path).is_file:
            raise FileExistsError(f"a table exists already at {self._folder}")
        with self._files.open_output_stream(path) as file:
            file.write(json.dumps(definition._asdict()).encode())

    def put(self, writes: Sequence[RowWrite]) -> None:
        """Atomically save the writes as a single Parquet file."""
        file_name = f"{uuid.uuid4().hex}.parquet"
        temp_path = f"{self._folder}/.{file_name}"
        types = pa.string(), pa.string(), pa.map_(pa.string(), pa.string())
        columns = list(map(pa.array, zip(*writes), types))
        pq.write_table(
            pa.table(columns, names=RowWrite._fields), temp_path, filesystem=self._files
        )
        self._files.move(temp_path, f"{self._folder}/{file_name}")

    def close(self) -> None:
        """Do nothing; no resources are held between calls to :meth:`put`."""


def read_recorded_definition(
    spark: SparkSession, folder: str, table_name: str
) -> TableDefinition:
    """Read the table definition saved by :class:`RecordingClient`."""
    path = f"{folder}/{table_name}/{_RECORDED_DEFINITION_FILE}"
    return TableDefinition(**json.loads(read_text(spark, path)))


def read_recorded_writes(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Return each distinct write saved by :class:`RecordingClient`, with its delivery count."""
    entries = F.sort_array(F.map_entries("cells")).alias("cells")
    return (
        _read_recording(spark, f"{folder}/{table_name}")
        .groupBy("row_key", "col_family", entries)
        .agg(F.count("*").alias("deliveries"))
        .withColumn("cells", F.map_from_entries("cells"))
    )


def read_recorded_deliveries(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Return each distinct cell in :func:`read_recorded_writes`, with its delivery count."""
    cell = F.explode("cells").alias("qualifier", "cell_value")
    cells = _read_recording(spark, f"{folder}/{table_name}").select(
        "row_key", "col_family", cell
    )
    return cells.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("deliveries"))


def _read_recording(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, [path] if exists(spark, path) else [], _WRITE_SCHEMA)
