"""Deduplicate a stream of valid log lines, no matter how late a collector redelivers them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logcells.functions.text import content_digest
from logcells.operators import json_logs
from logcells.session import changed_settings, default_settings
from logcells.sources.streams import reject_unsupported_files
from logcells.streaming.batches import with_trigger

_SCHEMA = "raw_line string, row_key string, line_id bigint"

# State never expires, so keep it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_lines(
    lines: DataFrame, path: str, interval: str | None = None, *, state_partitions: int
) -> StreamingQuery:
    """Append unseen lines to ``path``, keeping only a 32-byte digest per line in state.

    ``state_partitions`` cannot change after the first run, so size it for the stream's lifetime
    volume. One partition per 100 million lines is a reasonable starting point.
    """
    reject_unsupported_files(lines)
    line_id = (
        F.col("line_id") if "line_id" in lines.columns else F.lit(None).cast("bigint")
    )
    digest = content_digest(F.col("raw_line")).alias("digest")
    # Streaming dropDuplicates has no map-side step, so a heavily repeated line would skew one
    # task. Deduplicate within each Arrow batch first; only the digests leave the JVM.
    is_first = F.arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()(
        "digest"
    )
    prefiltered = lines.select(line_id.alias("line_id"), "raw_line", digest).filter(
        is_first
    )
    new_lines = (
        json_logs.parse_events(prefiltered)
        .select("raw_line", "row_key", "line_id", "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    writer = new_lines.writeStream.option("checkpointLocation", f"{path}/checkpoint")
    spark = lines.sparkSession
    overrides = {"spark.sql.shuffle.partitions": state_partitions}
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS), changed_settings(
        spark, overrides
    ):
        return with_trigger(writer, interval).start(f"{path}/lines", format="parquet")


def read_distinct_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated lines written by committed batches."""
    return spark.read.schema(_SCHEMA).parquet(f"{path}/lines")


def _is_first_occurrence(digests: pa.Array) -> pa.Array:
    return pc.equal(pc.index_in(digests, value_set=digests), np.arange(len(digests)))
