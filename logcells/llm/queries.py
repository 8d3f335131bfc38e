"""Queries that run each operator on a full corpus directory with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcells.llm import (
    embedding_dedup,
    language_id,
    mixing,
    quality,
    sentence_pieces,
    simhash,
    suffix_dedup,
    toxicity,
)
from logcells.llm.corpus import (
    BYTE_PAIR_MODEL,
    PIECE_MODEL,
    is_held_out,
    read_corpus,
    tokenizer_path,
    training_labels,
)
from logcells.llm.piece_transducer import PieceModel
from logcells.llm.token_counts import BytePairModel, count_tokens

CONTEXT_TOKENS = 2_048


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to its exact text."""
    model = PieceModel.read(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_corpus(spark, data_dir, "documents")
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    encoded = docs.select(
        "doc_id", text_hash, sentence_pieces.encode("text", model).alias("token_ids")
    )
    decoded_hash = F.sha2(sentence_pieces.decode("token_ids", model), 256)
    return encoded.withColumn("decoded_sha256", decoded_hash).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model fitted on all documents."""
    model = language_id.fit_language_model(read_corpus(spark, data_dir, "documents"))
    return language_id.identify_languages(read_corpus(spark, data_dir, "pages"), model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing previously seen passages of 100 bytes or more."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.find_repeats(docs).select(
        "doc_id",
        _n_bytes(),
        n_removed.cast("bigint").alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(suffix_dedup.deduplicated_bytes(), 256).alias("kept_sha256"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights large sources."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.tempered_weights(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and count its bad lines. Training excludes held-out labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    line_scores = F.col("assessed.line_scores")
    return docs.withColumn("assessed", quality.assess_quality("text", model)).select(
        *_prediction_columns(quality.MIN_SCORE),
        F.size(line_scores).alias("n_lines"),
        F.size(F.filter(line_scores, lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    model = BytePairModel.read(tokenizer_path(BYTE_PAIR_MODEL, tokenizer_dir))
    docs = read_corpus(spark, data_dir, "documents")
    counts = docs.select(
        "doc_id", _n_bytes(), count_tokens("text", model).alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its group's representative."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and contributing words. Training excludes held-out labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return docs.withColumn("assessed", toxicity.assess_toxicity("text", model)).select(
        *_prediction_columns(toxicity.MIN_SCORE),
        "assessed.used_words",
        "assessed.quoted_words",
    )


def _prediction_columns(min_score: float) -> list[Column | str]:
    score = F.col("assessed.score")
    predicted = (score >= min_score).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        score,
        predicted.alias("predicted"),
    ]


def _n_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes")
