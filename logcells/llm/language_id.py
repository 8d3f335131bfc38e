"""Identify the language of web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two, the reliability of declared
languages and each host's language distribution, are estimated from the input pages, using each
page's text-only prediction as a soft vote. Priors are smoothed hierarchically: host towards domain,
domain towards top-level suffix, and suffix towards the global prior.
"""

from __future__ import annotations

import html
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions.evaluation import bind_once
from logcells.llm.batches import map_texts, sanitize_text
from logcells.operators.hot_keys import salted_left_join, with_group_totals
from logcells.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_TRIGRAMS_PER_CHUNK = 1 << 14
_PSEUDO_COUNT = 0.5
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))

# Prior probability that a page declares its true language.
_DECLARATION_ACCURACY_PRIOR = 0.7

_HIDDEN_OR_TAG = (
    r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)"""
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# The last two labels, or three under a country-code second-level domain, as in example.co.uk.
_DOMAIN = r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
_SUFFIX = r"\.([a-z][^.]*)$"


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each trigram bucket (rows) in each of the ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the trigram counts of ``text`` per ``lang``, including duplicate rows.

    Rows without a language or without letters are ignored. If none remain, the only language is
    :data:`UNDETERMINED`. To bound model size, exceeding :data:`MAX_LANGUAGES` raises an error.
    """
    lang = F.lower(F.trim("lang"))
    counts = (
        docs.filter(lang != "")
        .select(lang.alias("lang"), sanitize_text("text").alias("text"))
        .mapInArrow(_count_trigrams, "lang string, bucket bigint, count bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("counts"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    _check_language_count(len(counts))
    count_matrix = np.full((_BUCKETS, max(len(counts), 1)), _PSEUDO_COUNT)
    for lang_id, lang_counts in enumerate(counts["counts"]):
        buckets, bucket_counts = map(np.asarray, lang_counts.values.flatten())
        count_matrix[buckets, lang_id] += bucket_counts
    languages = tuple(counts["lang"].to_pylist()) or (UNDETERMINED,)
    return LanguageModel(
        languages, np.log(count_matrix / count_matrix.sum(0)).astype(np.float32)
    )


def text_likelihoods(text: Column | str, model: LanguageModel) -> Column:
    """Return the full text's likelihood in each model language, normalized to sum to 1.

    HTML entities are unescaped. Returns null for null text or text without letters.
    """

    def score_text(raw_text: str) -> np.ndarray | None:
        buckets = _trigram_buckets(html.unescape(raw_text))
        if not len(buckets):
            return None
        chunks = np.split(
            buckets, range(_TRIGRAMS_PER_CHUNK, len(buckets), _TRIGRAMS_PER_CHUNK)
        )
        # Each byte appears in three trigrams but should only count once.
        log_probs = (
            sum(model.log_probabilities[chunk].sum(0, np.float64) for chunk in chunks)
            / 3
        )
        return np.exp(log_probs - np.logaddexp.reduce(log_probs))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(score_text, texts.to_pylist()), pa.list_(pa.float64()))

    return map_texts(text, lambda: score_batch, "array<double>")


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict a language per row of ``pages`` (``page_id``, ``url``, ``html``), keeping duplicates.

    Returns ``page_id``, the most likely ``lang``, its ``confidence``, and the evidence: ``host``,
    ``suffix``, and the separate text, markup and URL predictions (``text_lang``, ``declared_lang``,
    ``host_lang``). Missing evidence is null, and the prediction uses the remaining signals. Ties
    are broken alphabetically. ``smoothing`` is the weight, in pages, that each level of the host
    hierarchy gives to its parent's prior. Other columns are ignored.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    evidence = materialize(_extract_evidence(pages, model), "language-evidence")
    languages = F.lit(list(model.languages))
    lang_ids = range(len(model.languages))
    votes = [F.zeroifnull(F.col("by_text")[lang_id]) for lang_id in lang_ids]

    # Index 0 means that the declared language is missing or unknown to the model.
    declared_index = F.zeroifnull(
        F.array_position(languages, F.col("declared_lang"))
    ).cast("int")
    counts = np.zeros((len(lang_ids) + 1, len(lang_ids)))
    for declared, *sums in (
        evidence.groupBy(declared_index).agg(*map(F.sum, votes)).collect()
    ):
        counts[declared] = sums
    global_prior = F.lit(
        ((counts.sum(0) + 1) / (counts.sum() + len(lang_ids))).tolist()
    )
    declared_probs = F.from_json(
        F.lit(str(_declaration_likelihoods(counts, smoothing).tolist())),
        "array<array<double>>",
    )

    hosts = _compute_host_priors(evidence, votes, global_prior, smoothing)
    joined = salted_left_join(evidence, hosts, ["host"], "page_id")
    host_prior = _smoothed_prior(
        F.col("host_votes"), F.array(*votes), F.col("by_domain"), smoothing
    )
    joined = joined.withColumn("by_host", F.coalesce(host_prior, global_prior))

    fused = F.zip_with("by_host", declared_probs[declared_index], lambda a, b: a * b)
    text_probs = F.coalesce("by_text", F.array_repeat(F.lit(1.0), len(lang_ids)))
    fused = joined.withColumn(
        "fused", F.zip_with(fused, text_probs, lambda a, b: a * b)
    )

    def argmax_language(column: str) -> Column:
        return F.get(
            languages, (F.array_position(column, F.array_max(column)) - 1).cast("int")
        )

    return fused.select(
        "page_id",
        argmax_language("fused").alias("lang"),
        (F.array_max("fused") / _array_sum(F.col("fused"))).alias("confidence"),
        "host",
        "suffix",
        argmax_language("by_text").alias("text_lang"),
        "declared_lang",
        F.when(F.isnotnull("host"), argmax_language("by_host")).alias("host_lang"),
    )


def _extract_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    declared = F.coalesce(
        *(_extract(F.col("html"), pattern) for pattern in _DECLARATIONS)
    )
    return pages.select(
        "page_id",
        _extract(F.lower("url"), _HOST).alias("host"),
        F.lower(declared).alias("declared_lang"),
        text_likelihoods(F.regexp_replace("html", _HIDDEN_OR_TAG, " "), model).alias(
            "by_text"
        ),
    )


def _declaration_likelihoods(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return P(declared | language), indexed by [declared, language]. Row 0 is uninformative."""
    num_langs = counts.shape[1]
    prior = np.where(
        np.eye(*counts.shape, -1),
        _DECLARATION_ACCURACY_PRIOR,
        (1 - _DECLARATION_ACCURACY_PRIOR) / num_langs,
    )
    likelihoods = (counts + smoothing * prior) / (counts.sum(0) + smoothing)
    likelihoods[0] = 1
    return likelihoods


def _compute_host_priors(
    evidence: DataFrame, votes: list[Column], global_prior: Column, smoothing: float
) -> DataFrame:
    """Return each ``host`` with its ``suffix``, ``host_votes`` and domain prior (``by_domain``)."""

    def vote_cols(level: str) -> list[str]:
        return [f"{level}_{lang_id}" for lang_id in range(len(votes))]

    sums = (F.sum(vote).alias(name) for vote, name in zip(votes, vote_cols("host")))
    hosts = evidence.filter(F.isnotnull("host")).groupBy("host").agg(*sums)
    hosts = hosts.withColumn("suffix", _extract(F.col("host"), _SUFFIX))
    # Treat an IP address or single-label hostname as its own domain.
    domain = F.when(F.isnotnull("suffix"), _extract(F.col("host"), _DOMAIN))
    hosts = materialize(hosts.withColumn("domain", F.coalesce(domain, "host")), "hosts")
    for level in ("domain", "suffix"):
        totals = {
            alias: (F.sum, col)
            for alias, col in zip(vote_cols(level), vote_cols("host"))
        }
        hosts = with_group_totals(hosts, [level], "host", totals)

    host_votes, domain_votes, suffix_votes = (
        F.array(*vote_cols(level)) for level in ("host", "domain", "suffix")
    )
    suffix_prior = F.when(F.isnull("suffix"), global_prior).otherwise(
        _smoothed_prior(suffix_votes, domain_votes, global_prior, smoothing)
    )
    domain_prior = _smoothed_prior(domain_votes, host_votes, suffix_prior, smoothing)
    return hosts.select(
        "host",
        "suffix",
        host_votes.alias("host_votes"),
        domain_prior.alias("by_domain"),
    )


def _smoothed_prior(
    votes: Column, own_votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return a group's leave-one-out prior for a member, whose own votes count one level down."""
    other_votes = F.zip_with(
        votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    smoothed = F.zip_with(
        other_votes, parent_prior, lambda count, prob: count + smoothing * prob
    )
    return bind_once(
        smoothed,
        lambda counts: bind_once(
            _array_sum(counts), lambda total: F.transform(counts, lambda n: n / total)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _extract(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            np.add.at(counts_by_lang[lang], _trigram_buckets(text.as_py()), 1)
            _check_language_count(len(counts_by_lang))
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")


def _trigram_buckets(text: str) -> np.ndarray:
    words = text.lower().encode().translate(_TO_SPACES).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)
