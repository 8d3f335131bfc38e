"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Terms are words and stems that occur far more often in labelled toxic documents than in clean ones.
Each term has a weight per match kind. The context window around a match scales that weight: down if
the word is quoted or in reported speech, up if it is directed at the reader. A document's match
weights sum to its log odds of being toxic. Scoring requires no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.llm.batches import map_texts
from logcells.llm.corpus import sample_labelled_examples
from logcells.llm.fuzzy_lexicon import (
    EXACT,
    MAX_TERM_LETTERS,
    MIN_STEM_LETTERS,
    TWO_EDITS,
    Lexicon,
)
from logcells.llm.near_copies import group_examples
from logcells.llm.optimize import minimize, sigmoid
from logcells.storage import materialize, scratch_scope

MIN_SCORE = 0.3
MAX_EXAMPLES = 30_000

# Match contexts in ascending order of severity, and their prior weight multipliers.
QUOTED, REPORTED, PLAIN, AIMED = range(4)
_CONTEXT_FACTORS = (0.1, 0.4, 1.0, 1.3)

# Markers of reported speech and direct address in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says wrote called calling quoted word words term insult sagte schrieb nannte wort "
    "dit écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)
_ADDRESSING_WORDS = frozenset(
    "you your yourself du dich dein bist tu toi vous tú eres usted".split()
)

# Alphanumeric runs, optionally joined by single masking characters.
_WORD = re.compile(r"[^\W_]+(?:[*@$!][^\W_]+)*")
_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\S)["'“„‘](?!\s)|«)(?:[^"'“”’»]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""(?<!\s)["'“”’](?!\w)|»""")
_SENTENCE_END = re.compile(r"[.!?]\s")
_WINDOW_CHARACTERS = 160
_WINDOW_WORDS = 4

# Minimum log-likelihood ratio of a term's own toxic rate against the base rate of all words.
_MIN_EVIDENCE = 9.0
# A term must also occur in this many toxic examples not yet covered this often by earlier terms.
_MIN_SUPPORT = 3
# Training data may lack misspellings, so each exact match adds this pseudocount to the fuzzy kinds.
_ASSUMED_MISSPELLINGS = 0.3
_PENALTY = 0.5
_CONTEXT_PENALTY = 20.0
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_PAGE = 2_000

# Candidate term forms, in evaluation order.
_WHOLE, _STEM, _VARIANT = range(3)

# (match kind, term)
Entry = tuple[int, str]
# (toxicity label, most severe context of each matched word)
Example = tuple[int, dict[str, int]]


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. ``innocent`` is an allowlist of known clean words that resemble a term."""

    bias: float
    weights: dict[Entry, float]
    context_factors: tuple[float, ...] = _CONTEXT_FACTORS
    innocent: frozenset[str] = frozenset()


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on documents marked toxic (1) or clean (0) in ``labels`` (``doc_id``, ``label``).

    Samples at most ``max_examples`` documents. Near-duplicates with the same label are merged into
    one example with the union of their words. Every word and stem with enough evidence becomes a
    candidate term, and weights are fitted on the matches of the terms left after pruning. The
    lexicon is empty if there are no toxic examples.
    """
    with scratch_scope():
        sample = materialize(
            sample_labelled_examples(docs, labels, max_examples).distinct(), "examples"
        )
        sample = group_examples(sample, max_examples)
        counts = materialize(_word_counts(sample), "words")
        candidates = materialize(_candidate_terms(counts), "candidates")
        terms = _prune_redundant_terms(
            candidates.unionByName(_variants(candidates, counts)), counts
        )
        examples = _match_examples(sample, terms)
    return _fit_weights(terms, examples)


def assess_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a full text's ``score`` (0 to 1) and its matched ``used_words`` and ``quoted_words``.

    Each distinct word counts once, in its most severe context. Text with no matches, including null
    or empty text, gets the model's base score. Rows are scored independently, on their text only.
    """
    schema = "score double, used_words array<string>, quoted_words array<string>"
    return map_texts(text, partial(_make_scorer, model), schema)


def _make_scorer(model: ToxicityModel) -> Callable[[pa.Array], pa.Array]:
    matcher = _Matcher(Lexicon(term for _, term in model.weights), model.innocent)
    words_type = pa.list_(pa.string())
    schema = pa.struct(
        {"score": pa.float64(), "used_words": words_type, "quoted_words": words_type}
    )

    def score_matches(contexts: dict[str, int]) -> tuple[float, list[str], list[str]]:
        weights = {
            word: model.weights.get(matcher.entries[word], 0)
            for word in sorted(contexts)
        }
        contexts = {word: contexts[word] for word, weight in weights.items() if weight}
        evidence = sum(
            weights[word] * model.context_factors[contexts[word]] for word in contexts
        )
        used_words = [word for word, context in contexts.items() if context >= PLAIN]
        quoted_words = [word for word, context in contexts.items() if context < PLAIN]
        return sigmoid(model.bias + evidence), used_words, quoted_words

    return lambda texts: pa.array(
        [score_matches(contexts) for contexts in matcher(texts)], schema
    )


class _Matcher:
    """Matches texts against the lexicon, caching the lookup for each distinct word."""

    def __init__(self, lexicon: Lexicon, innocent: frozenset[str]) -> None:
        self._lexicon, self._innocent = lexicon, innocent
        self._searched: set[str] = set()
        self.entries: dict[str, Entry] = {}

    def __call__(self, texts: pa.Array) -> Iterator[dict[str, int]]:
        """Yield one dict per text, mapping each matched word to its most severe context."""
        if len(self._searched) > _MAX_CACHED_WORDS:
            self._searched, self.entries = set(), {}
        lowercased = [text.lower() for text in texts.to_pylist()]
        vocabularies = [set(_WORD.findall(text)) for text in lowercased]
        uncached_words = set().union(*vocabularies) - self._searched
        self._searched |= uncached_words
        self.entries |= _closest_entries(self._lexicon, uncached_words - self._innocent)
        for text, vocabulary in zip(lowercased, vocabularies):
            matched_words = self.entries.keys() & vocabulary
            tokens = _WORD.finditer(text) if matched_words else ()
            yield _most_severe_contexts(
                (m[0], _classify_context(text, *m.span()))
                for m in tokens
                if m[0] in matched_words
            )


def _closest_entries(lexicon: Lexicon, words: Iterable[str]) -> dict[str, Entry]:
    matches = sorted(
        lexicon.search(list(words)), key=lambda m: (-m.kind, len(m.term), m.term)
    )
    return {match.word: (match.kind, match.term) for match in matches}


def _most_severe_contexts(contexts: Iterable[tuple]) -> dict:
    return dict(sorted(set(contexts)))


def _classify_context(text: str, start: int, end: int) -> int:
    """Classify a word's context from the surrounding window, limited to the same line."""
    before = text[max(start - _WINDOW_CHARACTERS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _WINDOW_CHARACTERS].partition("\n")[0]
    if before.startswith("> ") or (
        _CLOSING_QUOTE.search(after) and _OPEN_QUOTE.search(before)
    ):
        return QUOTED
    leading = _WORD.findall(_SENTENCE_END.split(before)[-1])[-_WINDOW_WORDS:]
    trailing = _WORD.findall(_SENTENCE_END.split(after)[0])[:_WINDOW_WORDS]
    if not _ADDRESSING_WORDS.isdisjoint(leading + trailing):
        return AIMED
    return PLAIN if _REPORTING_WORDS.isdisjoint(leading) else REPORTED


def _word_counts(sample: DataFrame) -> DataFrame:
    """Count the total and toxic examples per ``word``, and collect the toxic example IDs."""

    def tokenize(texts: pa.Array) -> pa.Array:
        distinct_words = [
            list(set(_WORD.findall(text.lower()))) for text in texts.to_pylist()
        ]
        return pa.array(distinct_words, pa.list_(pa.string()))

    words = F.explode_outer(map_texts("text", lambda: tokenize, "array<string>")).alias(
        "word"
    )
    is_toxic = F.col("label") == 1
    has_duplicates = F.col("has_copies")
    toxic_ids = F.collect_set(F.when(is_toxic, F.col("example")))
    clean_group_ids = F.collect_set(
        F.when(~is_toxic & has_duplicates, F.col("example"))
    )
    n_clean = F.size(clean_group_ids) + F.count_if(~is_toxic & ~has_duplicates)
    n_toxic = F.size(toxic_ids)
    by_word = sample.select(words, "label", "example", "has_copies").groupBy("word")
    return by_word.agg(
        n_toxic.alias("toxic"),
        (n_toxic + n_clean).alias("uses"),
        toxic_ids.alias("users"),
    )


def _explode_terms(counts: DataFrame) -> DataFrame:
    """Explode each word into one row per possible ``term``: the whole word and its stems."""
    word_length = F.length("word")
    stem_lengths = F.sequence(
        F.lit(MIN_STEM_LETTERS), F.least(word_length, F.lit(MAX_TERM_LETTERS))
    )
    stems = F.explode(F.transform(stem_lengths, lambda length: F.left("word", length)))
    unstemmed = counts.filter(word_length <= MAX_TERM_LETTERS).withColumn(
        "term", F.col("word")
    )
    stemmed = counts.filter(word_length >= MIN_STEM_LETTERS).withColumn("term", stems)
    return unstemmed.withColumn("form", F.lit(_WHOLE)).union(
        stemmed.withColumn("form", F.lit(_STEM))
    )


def _candidate_terms(counts: DataFrame) -> DataFrame:
    """Return words and stems strongly associated with toxic examples, with their ``evidence``."""
    sums = F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    totals = counts.agg(*sums).first()
    base_rate = ((totals.toxic or 0) + 1) / ((totals.uses or 0) + 2)

    n_toxic, n_total = F.col("toxic"), F.col("uses")
    rate = n_toxic / n_total
    clean_evidence = F.zeroifnull(
        (n_total - n_toxic) * F.log((1 - rate) / (1 - base_rate))
    )
    evidence = n_toxic * F.log(rate / base_rate) + clean_evidence
    terms = _explode_terms(counts).groupBy("term", "form").agg(*sums)
    candidates = terms.filter(
        (rate > (1 + base_rate) / 2) & (evidence >= _MIN_EVIDENCE)
    )
    return candidates.select("term", "form", evidence.alias("evidence"))


def _variants(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find words that fuzzy-match a candidate term.

    Similarity is itself evidence, so a net toxic count of ``_MIN_SUPPORT`` is enough.
    """

    def paginate(df: DataFrame, column: str) -> DataFrame:
        page_id = F.pmod(F.xxhash64(column), df.count() // _WORDS_PER_PAGE + 1)
        return (
            df.groupBy(page_id).agg(F.collect_list(column).alias(column)).select(column)
        )

    def fuzzy_match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, words in zip(batch["term"], batch["word"]):
                matched = {
                    match.word for match in Lexicon(terms.as_py()).search(words.as_py())
                }
                yield pa.record_batch({"term": pa.array(sorted(matched), pa.string())})

    net_toxic = 2 * F.col("toxic") - F.col("uses")
    toxic_words = counts.filter(
        (net_toxic >= _MIN_SUPPORT) & (F.length("word") <= MAX_TERM_LETTERS)
    )
    candidate_words = candidates.filter(F.col("form") == _WHOLE).select(
        F.col("term").alias("word")
    )
    remaining_words = toxic_words.join(candidate_words, "word", "anti")
    page_pairs = paginate(candidates, "term").crossJoin(
        paginate(remaining_words, "word")
    )
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    variants = (
        page_pairs.repartition(num_partitions)
        .mapInArrow(fuzzy_match, "term string")
        .distinct()
    )
    return variants.withColumns({"form": F.lit(_VARIANT), "evidence": F.lit(0.0)})


def _match_examples(sample: DataFrame, terms: list[str]) -> list[Example]:
    def make_matcher() -> Callable[[pa.Array], pa.Array]:
        matcher = _Matcher(Lexicon(terms), frozenset())
        return lambda texts: pa.array(
            [list(contexts.items()) for contexts in matcher(texts)],
            pa.map_(pa.string(), pa.int32()),
        )

    match_entries = F.map_entries(
        map_texts("text", make_matcher, "map<string, int>")
    ).alias("found")
    by_example = sample.select("example", "label", match_entries).groupBy(
        "example", "label"
    )
    rows = by_example.agg(F.array_distinct(F.flatten(F.collect_set("found")))).collect()
    return [
        (label, _most_severe_contexts(matches)) for _, label, matches in sorted(rows)
    ]


def _net_toxic_counts(examples: list[Example]) -> Counter:
    """Return the number of toxic examples minus clean examples for each matched word."""
    net_toxic = Counter()
    for is_toxic, contexts in examples:
        net_toxic.update(dict.fromkeys(contexts, 1 if is_toxic else -1))
    return net_toxic


def _prune_redundant_terms(candidates: DataFrame, counts: DataFrame) -> list[str]:
    """Drop redundant stems, and words whose toxic examples are already covered by earlier terms.

    Selection is greedy, so candidates are streamed to the driver in order, one partition at a time.
    Every selected term adds coverage, so there are no more terms than toxic examples.
    """
    is_stem = F.col("form") == _STEM
    occurrences = (
        _explode_terms(counts.filter("toxic > 0"))
        .withColumn("is_stem", is_stem)
        .drop("form")
    )
    longest_first = F.when(F.col("form") != _VARIANT, F.length("term")).desc()
    ranked = (
        candidates.withColumn("is_stem", is_stem)
        .join(occurrences, ["term", "is_stem"])
        .orderBy("form", F.desc("evidence"), longest_first, "term")
        .select("form", "term", "word", "users")
    )
    terms = []
    covered_words = set()
    coverage = Counter()
    for (_, term), rows in groupby(ranked.toLocalIterator(), key=lambda row: row[:2]):
        uncovered_words = {
            row.word: row.users for row in rows if row.word not in covered_words
        }
        toxic_ids = set().union(*uncovered_words.values())
        if (
            sum(coverage[example_id] < _MIN_SUPPORT for example_id in toxic_ids)
            >= _MIN_SUPPORT
        ):
            terms.append(term)
            covered_words.update(uncovered_words)
            for example_ids in uncovered_words.values():
                coverage.update(example_ids)
    return terms


def _fit_weights(terms: list[str], examples: list[Example]) -> ToxicityModel:
    """Fit an L2-regularised logistic regression.

    Parameters shrink towards each entry's own log odds ratio and the prior context factors.
    """
    entries = _closest_entries(
        Lexicon(terms), {word for _, matches in examples for word in matches}
    )
    fuzzy_words = {word for word, (kind, _) in entries.items() if kind != EXACT}
    net_toxic = _net_toxic_counts(examples)

    features = sorted({(kind, term) for term in terms for kind in range(TWO_EDITS + 1)})
    feature_index = {entry: i for i, entry in enumerate(features)}
    hits = []
    for i, (is_toxic, contexts) in enumerate(examples):
        # Leave-one-out: ignore an example's own label when allowlisting, to mimic unseen text.
        own_vote = 1 if is_toxic else -1
        words = [
            w
            for w in contexts
            if w in entries and (w not in fuzzy_words or net_toxic[w] >= own_vote)
        ]
        hits += [(i, feature_index[entries[word]], contexts[word]) for word in words]
    example_ids, feature_ids, context_ids = np.array(hits, np.int64).reshape(-1, 3).T
    labels = np.array([is_toxic for is_toxic, _ in examples], float)

    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    n_toxic = np.bincount(feature_ids, labels[example_ids], len(features))
    n_clean = np.bincount(
        feature_ids, (1 - labels[example_ids]) * (context_ids >= PLAIN), len(features)
    )
    pseudocounts = [
        (kind != EXACT) * _ASSUMED_MISSPELLINGS * n_toxic[feature_index[EXACT, term]]
        for kind, term in features
    ]
    base_log_odds = log(base_rate / (1 - base_rate))
    log_odds_ratios = (
        np.log((n_toxic + pseudocounts + base_rate) / (n_clean + 1 - base_rate))
        - base_log_odds
    )
    prior = np.concatenate(
        [[base_log_odds], np.log(_CONTEXT_FACTORS), log_odds_ratios.clip(0)]
    )
    penalty = np.repeat(
        [_PENALTY, _CONTEXT_PENALTY, _PENALTY],
        [1, len(_CONTEXT_FACTORS), len(features)],
    )

    def unpack(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_factors, weights = np.split(params[1:], [len(_CONTEXT_FACTORS)])
        return float(params[0]), np.exp(log_factors), weights

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, factors, weights = unpack(params)
        log_odds = bias + np.bincount(
            example_ids, weights[feature_ids] * factors[context_ids], len(labels)
        )
        errors = sigmoid(log_odds) - labels
        scaled_errors = errors[example_ids] * factors[context_ids]
        context_gradient = np.bincount(
            context_ids, scaled_errors * weights[feature_ids], len(factors)
        )
        gradient = np.concatenate(
            [
                [errors.sum()],
                context_gradient,
                np.bincount(feature_ids, scaled_errors, len(features)),
            ]
        )
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        delta = params - prior
        return loss + penalty * delta @ delta / 2, gradient + penalty * delta

    bias, factors, weights = unpack(minimize(objective, prior))
    return ToxicityModel(
        bias=bias,
        weights={
            entry: weight
            for entry, weight in zip(features, weights.tolist())
            if weight > 0
        },
        context_factors=tuple(factors.tolist()),
        innocent=frozenset(word for word in fuzzy_words if net_toxic[word] < 0),
    )
