"""Find misspelled terms by intersecting each word's Levenshtein automaton with a lexicon trie.

An automaton's state is one bitmask per edit distance: bit ``i`` is set if the current trie prefix
matches the first ``i`` letters of the word within that distance (Wu and Manber, 1992). Words
traverse the trie in batches, and a branch is pruned once its state is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from logcells.llm.batches import concat_ranges

# Match kinds, closest first. EXTENDED means that the word is the term plus a suffix.
EXACT, EXTENDED, ONE_EDIT, TWO_EDITS = range(4)

MIN_STEM_LETTERS = 5
MAX_TERM_LETTERS = 40

# Minimum term lengths at which one and two edits are allowed.
_EDIT_LENGTH_THRESHOLDS = (4, 8)
# Words are truncated to fit a 64-bit state. No term is long enough to match later letters.
_STATE_LETTERS = 60
_STATES_PER_CHUNK = 1 << 18


class Match(NamedTuple):
    word: str
    kind: int
    term: str


class Lexicon:
    """A trie of terms, numbered breadth first so that the children of a node are consecutive."""

    def __init__(self, terms: Iterable[str]) -> None:
        terms = set(terms)
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LETTERS} letters")
        max_term_len = {"": 0}
        for term in sorted(terms, key=len):
            max_term_len.update(
                {term[:depth]: len(term) for depth in range(1, len(term) + 1)}
            )
        self._paths = paths = sorted(max_term_len, key=lambda path: (len(path), path))

        node_by_path = {path: node for node, path in enumerate(paths)}
        parents = np.array([node_by_path[path[:-1]] for path in paths[1:]], np.int64)
        self._children = np.bincount(parents, minlength=len(paths))
        self._first_child = 1 + np.cumsum(self._children) - self._children
        last_letters = [0, *(ord(path[-1]) for path in paths[1:])]
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)
        self._is_term = np.array([path in terms for path in paths])
        self._own_edits = np.digitize(
            [len(path) for path in paths], _EDIT_LENGTH_THRESHOLDS
        )
        self._edits_below = np.digitize(
            [max_term_len[path] for path in paths], _EDIT_LENGTH_THRESHOLDS
        )

    def search(self, words: Sequence[str]) -> Iterator[Match]:
        """Yield every matching term for each word, with the closest match kind."""
        batch_size = max(
            _STATES_PER_CHUNK // max(self._is_term.sum(), _STATE_LETTERS), 1
        )
        for start in range(0, len(words), batch_size):
            yield from self._intersect(words[start : start + batch_size])

    def _intersect(self, words: Sequence[str]) -> Iterator[Match]:
        letter_masks, accept_bits = self._automata(words)
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [np.full(len(words), bits) for bits in (0b1, 0b11, 0b111)]
        while len(nodes):
            fanout = self._children[nodes]
            word_ids, nodes = word_ids.repeat(fanout), concat_ranges(
                self._first_child[nodes], fanout
            )
            match_mask = letter_masks[word_ids, self._letter[nodes]]
            prev_states = [state.repeat(fanout) for state in states]
            states = [prev_states[0] << 1 & match_mask]
            for fewer_edits, same_edits in zip(prev_states, prev_states[1:]):
                # Transition on a match, deletion, substitution or insertion.
                states.append(
                    same_edits << 1 & match_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )

            active = np.flatnonzero(
                np.choose(self._edits_below[nodes], states)
                & 2 * accept_bits[word_ids] - 1
            )
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            terminals = np.flatnonzero(self._is_term[nodes])
            distances = sum(
                state[terminals] & accept_bits[word_ids[terminals]] == 0
                for state in states
            )
            for index, distance in zip(terminals.tolist(), distances.tolist()):
                term = self._paths[nodes[index]]
                if distance == 0:
                    yield Match(words[word_ids[index]], EXACT, term)
                elif states[0][index] and len(term) >= MIN_STEM_LETTERS:
                    yield Match(words[word_ids[index]], EXTENDED, term)
                elif distance <= self._own_edits[nodes[index]]:
                    yield Match(
                        words[word_ids[index]],
                        ONE_EDIT if distance == 1 else TWO_EDITS,
                        term,
                    )

    def _automata(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's position bitmask per alphabet letter, and its accepting bit."""
        truncated = [word[:_STATE_LETTERS] for word in words]
        lengths = np.array([len(word) for word in truncated])
        code_points = np.frombuffer("".join(truncated).encode("utf-32-le"), "<u4")
        letter_ids = np.searchsorted(self._alphabet, code_points, side="right") - 1
        bits = (self._alphabet[letter_ids] == code_points) << concat_ranges(1, lengths)
        masks = np.zeros((len(words), len(self._alphabet)), np.int64)
        np.add.at(
            masks.ravel(),
            np.arange(len(words)).repeat(lengths) * masks.shape[1] + letter_ids,
            bits,
        )
        return masks, 1 << lengths
