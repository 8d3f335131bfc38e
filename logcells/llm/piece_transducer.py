"""A SentencePiece model compiled into weighted finite-state transducers.

The normaliser is deterministic, so composing it with a text yields a single string. The pieces form
a trie of character arcs, with an arc back to the start state wherever a piece ends; that arc emits
the piece and carries its weight. An out-of-vocabulary character gets a higher-cost byte fallback
arc. An encoding is the shortest path, in the tropical semiring (min, +), through the composition
of the string with this transducer.

In a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks,
which cannot be meaningfully summed. Instead, a path is the BPE result if and only if no merge would
cross the boundary between two adjacent pieces (Berglund, Martens and van der Merwe, "Constructing a
BPE tokenization DFA", 2024). The transducer therefore tracks the previous piece and gives infinite
weight to arcs that cannot follow it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import inf
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2 as model_format

from logcells.llm.batches import BoundedCache

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Extra cost of an unknown character in a unigram model, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
_MAX_SHARED_CHARACTERS = 64


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and normalisation settings needed for encoding and decoding."""

    is_bpe: bool
    ids: dict[str, int]
    costs: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    rewrite_rules: bytes
    squeezes_spaces: bool
    adds_leading_space: bool

    @staticmethod
    def read(path: str) -> PieceModel:
        """Read a unigram or BPE model that has byte fallback and no user-defined pieces."""
        model = model_format.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        piece_types = model_format.ModelProto.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not (trainer.byte_fallback and normaliser.escape_whitespaces)
            or trainer.treat_whitespace_as_suffix
            or any(
                entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in model.pieces
            )
        ):
            raise ValueError(
                f"{path} is not a plain unigram or BPE model with byte fallback"
            )

        ids = {}
        costs = {}
        byte_ids = [0] * 256
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                ids[entry.piece], costs[entry.piece] = piece_id, -entry.score
                surfaces.append(entry.piece.replace(SPACE, " ").encode())
            elif entry.type == piece_types.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]))
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
        return PieceModel(
            is_bpe=trainer.model_type == trainer.BPE,
            ids=ids,
            costs=costs,
            byte_ids=byte_ids,
            surfaces=surfaces,
            unknown_id=trainer.unk_id,
            rewrite_rules=normaliser.precompiled_charsmap,
            squeezes_spaces=normaliser.remove_extra_whitespaces,
            adds_leading_space=normaliser.add_dummy_prefix,
        )


class Normaliser:
    """Applies the model's normalisation rules by longest match and escapes spaces."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        # Layout: a length prefix, a double-array trie of that length, null-terminated replacements.
        trie_end = 4 + int.from_bytes(model.rewrite_rules[:4], "little")
        self._units = array("I", model.rewrite_rules[4:trie_end])
        self._replacements = model.rewrite_rules[trie_end:]

    def __call__(self, text: str) -> str:
        prefix = SPACE if text and self._model.adds_leading_space else ""
        if self._units:
            text = self._rewritten(text.encode()).decode()
        if self._model.squeezes_spaces:
            return (prefix + re.sub(" +", SPACE, text.lstrip(" "))).rstrip(SPACE)
        return prefix + text.replace(" ", SPACE)

    def _rewritten(self, text: bytes) -> bytearray:
        output, start = bytearray(), 0
        while start < len(text):
            replacement = text[start : start + 1]
            next_start = start + 1
            state = self._children(0)
            for end in range(start, len(text)):
                unit = self._units[state ^ text[end]]
                if unit & 0x800000FF != text[end]:
                    break
                state = self._children(state ^ text[end])
                if unit & 0x100:
                    offset = self._units[state] & 0x7FFFFFFF
                    replacement = self._replacements[
                        offset : self._replacements.index(0, offset)
                    ]
                    next_start = end + 1
            output += replacement
            start = next_start
        return output

    def _children(self, state: int) -> int:
        unit = self._units[state]
        return state ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class PieceTransducer:
    """Maps normalised text to piece ids. It is composed with each input on the fly."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._fallback = (
            1.0 if model.is_bpe else max(model.costs.values()) + _FALLBACK_PENALTY
        )
        self._may_follow = BoundedCache(
            self._survive_merging if model.is_bpe else lambda _: True
        )
        self._merge_steps = BoundedCache(self._replay_merges)
        self._output = BoundedCache(self._packed_ids)

        # Each state maps a character to (next state, matched prefix, final weight).
        self._start: dict[str, tuple[dict, str, float]] = {}
        for piece in model.ids:
            state = self._start
            for length, character in enumerate(piece, 1):
                if character not in state:
                    state[character] = self._arc(piece[:length])
                state = state[character][0]

    def shortest_paths(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Yield the piece ids on each text's shortest path, packed as 32-bit integers.

        The composition of a prefix shared with the previous text is reused, so sorted input is faster.
        """
        for character in set("".join(texts)).difference(self._start):
            self._start[character] = self._arc(character)

        prefix = ""
        frontiers = [[(self._start, 0.0, "", None)]]
        for text in texts:
            while not text.startswith(prefix):
                prefix = prefix[:-1]
            del frontiers[len(prefix) + 1 :]
            for character in text[len(prefix) : _MAX_SHARED_CHARACTERS]:
                frontiers.append(self._advance(frontiers[-1], character))
            prefix = text[:_MAX_SHARED_CHARACTERS]
            frontier = reduce(
                self._advance, text[_MAX_SHARED_CHARACTERS:], frontiers[-1]
            )

            ids, (_, _, piece, backpointer) = [], frontier[-1]
            while backpointer:
                ids.append(self._output[piece])
                piece, backpointer = backpointer
            yield b"".join(reversed(ids))

    def _advance(self, frontier: list[tuple], character: str) -> list[tuple]:
        """Advance the frontier by one character. The start state is last in the result.

        Each entry is (state, distance, previous piece, backpointer). Keeping only the best path to
        the start state is exact: a unigram model ignores the previous piece, and under BPE each
        prefix has only one path of finite weight.
        """
        next_frontier, best_distance = [], inf
        for state, distance, prev_piece, backpointer in frontier:
            if character in state:
                state, piece, weight = state[character]
                if state:
                    next_frontier.append((state, distance, prev_piece, backpointer))
                if (
                    distance + weight < best_distance
                    and self._may_follow[prev_piece, piece]
                ):
                    best_distance = distance + weight
                    start_entry = (
                        self._start,
                        best_distance,
                        piece,
                        (prev_piece, backpointer),
                    )
        next_frontier.append(start_entry)
        return next_frontier

    def _arc(self, text: str) -> tuple[dict, str, float]:
        if text in self._model.ids:
            return {}, text, 1.0 if self._model.is_bpe else self._model.costs[text]
        return {}, text, self._fallback if len(text) == 1 else inf

    def _packed_ids(self, piece: str) -> bytes:
        if piece in self._model.ids:
            return array("i", [self._model.ids[piece]]).tobytes()
        return array(
            "i", [self._model.byte_ids[byte] for byte in piece.encode()]
        ).tobytes()

    def _survive_merging(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE forms two adjacent pieces without merging across their boundary."""
        left, right = pair
        right_steps = self._merge_steps[right]
        if not (left and right_steps):
            return bool(right_steps)
        left_iter = iter(self._merge_steps[left])
        right_iter = iter(right_steps)
        (_, left_edge, left_rank), (right_edge, _, right_rank) = next(left_iter), next(
            right_iter
        )
        while True:
            # On equal rank, the leftmost merge is applied first.
            boundary_rank = self._model.costs.get(left_edge + right_edge, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_edge, _, right_rank = next(right_iter)
            elif left_rank < inf:
                _, left_edge, left_rank = next(left_iter)
            else:
                return True

    def _replay_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge rank) for each BPE step of a piece.

        The result is empty if the merges never produce the piece.
        """
        symbols, steps = list(piece), []
        while True:
            ranks = [self._model.costs.get(a + b, inf) for a, b in pairwise(symbols)]
            best_rank = min(ranks, default=inf)
            steps.append((symbols[0], symbols[-1], best_rank))
            if best_rank == inf:
                return steps if len(symbols) == 1 else []
            idx = ranks.index(best_rank)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
