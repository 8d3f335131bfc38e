"""Read the Parquet datasets in a corpus directory and sample labelled examples from them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "word_bpe_49k.json"

_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the datasets defined in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Executors don't need access to the file.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout set, whose labels no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == _HELD_OUT_FOLD


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding holdout rows."""
    labels_df = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hashes, regardless of order and partitioning."""
    row_hash = F.xxhash64(*df.columns)
    # Pre-filter within each partition so only a small multiple of the limit reaches a single task.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )


def sample_labelled_examples(
    docs: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents matching at most ``limit`` labelled ids.

    Ignores labels other than 0 and 1, null ids, and ids with conflicting labels.
    """
    valid_df = labels_df.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_df = F.broadcast(bounded_sample(consistent_df, limit))
    examples_df = docs.select("doc_id", "text").join(sampled_df, "doc_id")
    return examples_df.select("text", F.col("label").cast("int"))
