"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages but
the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.llm import mixing, quality, sentence_pieces, simhash, suffix_dedup
from logcells.llm.corpus import (
    PIECE_MODEL,
    read_corpus,
    tokenizer_path,
    training_labels,
)
from logcells.llm.piece_transducer import PieceModel
from logcells.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    The model is always trained on the labelled documents in ``sf_dir``, regardless of ``docs``.
    """
    training_docs = read_corpus(spark, sf_dir, "documents")
    model = quality.fit_quality_model(
        training_docs, training_labels(spark, sf_dir, "quality")
    )
    return quality.drop_low_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, update ``n_chars``, and drop rows left with no text."""
    deduped_df = suffix_dedup.remove_repeats(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).filter(
        "n_chars > 0"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling the large ones.

    Rows without a source are treated as a separate source.
    """
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids (empty for null) and flag whether it round-trips."""
    model = PieceModel.read(tokenizer_path(PIECE_MODEL))
    decoded = sentence_pieces.decode("token_ids", model)
    return docs.withColumn("token_ids", sentence_pieces.encode("text", model)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (decoded == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
