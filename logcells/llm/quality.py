"""Document quality scoring with a conditional random field that labels each line good or bad.

A line's features are binned, language-independent metrics of that line and the previous and next
lines. The document score is the length-weighted mean of each line's probability of being good.
Scoring does not require a shuffle.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.llm.batches import (
    group_start_mask,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
)
from logcells.llm.chain_crf import ChainCrf
from logcells.llm.corpus import sample_labelled_examples

MIN_SCORE = 0.7
MAX_EXAMPLES = 6_000
MAX_EXAMPLE_LINES = 500

# Character classes to count. Lowercase letters and non-ASCII bytes are not counted.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”。')

# Each metric ranges from 0 to about 1 and is binned at these edges.
_BIN_EDGES = (0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
_LONG_LINE_BYTES = 2_000
_NO_LINE = len(_BIN_EDGES) + 1
_NUM_MEASURES = len(_BYTE_KINDS) + 8
_NUM_FEATURES = 3 * _NUM_MEASURES * (_NO_LINE + 1)

_EXAMPLES_PER_CHAIN = 3
_PRIOR_LOG_ODDS = 2.0
_PENALTY = 1.0


class _Lines(NamedTuple):
    """The source row index, byte length and binned metrics of each non-blank line in a batch."""

    row: np.ndarray
    length: np.ndarray
    bins: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_lines: int = MAX_EXAMPLE_LINES,
) -> ChainCrf:
    """Fit a CRF on documents that ``labels`` (``doc_id``, ``label``) marks good (1) or bad (0).

    Samples at most ``max_examples`` whole documents, excluding those that are blank or have more
    than ``max_example_lines`` lines. Lines inherit their document's label, and each training
    sequence concatenates several documents so that the model also sees label transitions. With no
    training examples, the model classifies every line as good.
    """

    def compute_packed_bins(texts: pa.Array) -> pa.Array:
        lines = _measure_lines(texts)
        offsets = np.searchsorted(lines.row, np.arange(len(texts) + 1))
        return unflatten_bytes(lines.bins.ravel(), offsets * _NUM_MEASURES)

    bins_col = map_texts("text", lambda: compute_packed_bins, "binary").alias("bins")
    sample = (
        sample_labelled_examples(docs, labels, max_examples)
        .filter(F.regexp_count("text", F.lit("\n")) < max_example_lines)
        .select(F.xxhash64("text").alias("draw"), "label", bins_col)
        .distinct()
        .orderBy("draw", "label")
        .limit(max_examples)
        .toArrow()
    )
    prior = ChainCrf(
        np.full(_NUM_FEATURES, _PRIOR_LOG_ODDS / (3 * _NUM_MEASURES)), np.zeros((2, 2))
    )
    bins, offsets = flatten_bytes(sample["bins"].combine_chunks())
    if not len(bins):
        return prior
    example_idx = np.repeat(np.arange(len(sample)), np.diff(offsets) // _NUM_MEASURES)
    is_first = group_start_mask(example_idx // _EXAMPLES_PER_CHAIN)
    features = _build_features(bins.reshape(-1, _NUM_MEASURES), is_first)
    return prior.fitted(
        features, is_first, sample["label"].to_numpy()[example_idx], _PENALTY
    )


def assess_quality(text: Column | str, model: ChainCrf) -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and ``line_scores`` for its non-blank lines.

    Null or blank text has no lines and scores 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = _measure_lines(texts)
        is_first = group_start_mask(lines.row)
        line_scores = model.marginals(
            _build_features(lines.bins, is_first), is_first
        ).clip(0, 1)
        weighted_sums = np.bincount(lines.row, line_scores * lines.length, len(texts))
        scores = weighted_sums / np.bincount(lines.row, lines.length, len(texts)).clip(
            1
        )
        offsets = np.searchsorted(lines.row, np.arange(len(texts) + 1)).astype(np.int32)
        fields = [scores, pa.ListArray.from_arrays(offsets, line_scores)]
        return pa.StructArray.from_arrays(fields, ["score", "line_scores"])

    return map_texts(
        text, lambda: score_batch, "score double, line_scores array<double>"
    )


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each row's ``text`` independently and keep rows that score at least ``min_score``."""
    return docs.filter(assess_quality("text", model).score >= min_score)


def _build_features(bins: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Map the binned metrics of each line and its two neighbours to feature indices."""
    current_bins = bins.T
    prev_bins = np.where(is_first, _NO_LINE, np.roll(current_bins, 1, axis=1))
    next_bins = np.where(
        np.roll(is_first, -1), _NO_LINE, np.roll(current_bins, -1, axis=1)
    )
    offsets = np.arange(0, _NUM_FEATURES, _NO_LINE + 1, dtype=np.int16)
    return np.ascontiguousarray(
        np.vstack([current_bins, prev_bins, next_bins]) + offsets[:, None]
    )


def _measure_lines(texts: pa.Array) -> _Lines:
    lines_by_text = [
        [stripped for line in text.split(b"\n") if (stripped := line.strip())]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    row_idx = np.repeat(np.arange(len(texts)), [len(lines) for lines in lines_by_text])
    data, offsets = flatten_bytes(
        pa.array([line for lines in lines_by_text for line in lines], pa.binary())
    )
    lengths = np.diff(offsets)

    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_KINDS, 1):
        class_by_byte[list(characters.encode())] = class_id
    byte_classes = class_by_byte[data]
    class_ratios = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id + 1), offsets))
        / lengths
        for class_id in range(len(_BYTE_KINDS))
    ]
    word_metrics = [
        metrics for lines in lines_by_text for metrics in _word_measures(lines)
    ]
    word_metrics = np.reshape(
        word_metrics, (len(row_idx), _NUM_MEASURES - len(_BYTE_KINDS))
    )
    bins = np.searchsorted(_BIN_EDGES, np.column_stack([*class_ratios, word_metrics]))
    return _Lines(row_idx, lengths, bins.astype(np.uint8))


def _word_measures(lines: list[bytes]) -> Iterator[tuple[float, ...]]:
    line_counts = Counter(lines)
    for line in lines:
        words = line.split()
        num_words, next_words = len(words), words[1:]
        yield (
            len(line) / _LONG_LINE_BYTES,
            3 * num_words / len(line),
            1 - len(set(words)) / num_words,
            (len(next_words) - len(set(zip(words, next_words)))) / num_words,
            sum(map(eq, words, next_words)) / num_words,
            line[:1].islower(),
            line.endswith(_SENTENCE_ENDS),
            1 - 1 / line_counts[line],
        )
