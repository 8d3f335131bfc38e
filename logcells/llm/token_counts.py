"""Count byte-level BPE tokens without materializing them, and without a shuffle.

A word's symbols form a linked list, and a heap yields the adjacent pair of lowest rank. The count
is the number of initial symbols minus the number of merges. Texts are first split into segments
at guaranteed word boundaries, and each worker caches the count of each distinct segment.
"""

from __future__ import annotations

import json
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column

from logcells.llm.batches import (
    SegmentCache,
    dictionary_encode_segments,
    flatten_bytes,
    map_texts,
)

# The two supported pre-tokenizer patterns: one keeps leading spaces, the other drops whitespace.
_SPACED_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Cyrillic, punctuation, symbols, kana, ideographs, Hangul and emoji: the characters whose
# category, case and composition are the same in all Unicode versions in use.
_STABLE_UNICODE_TEXT = re.compile(
    "[\x00-\u024f\u0400-\u045f\u2010-\u2027\u20a0-\u20bf\u2600-\u27bf\u3000-\u3011"
    "\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e\U0001f300-\U0001faff]*"
)

# Exclude the four ASCII separators that Python treats as whitespace but Unicode doesn't.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

_NO_SYMBOL = -1
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class BytePairModel:
    """The subset of a ``tokenizers`` JSON file needed to count tokens."""

    added_tokens: list[str]
    normalizers: list[dict]
    word_pattern: str
    inner_symbols: list[int]
    final_symbols: list[int]
    # The (left, right, merged) symbols of each merge, indexed by rank.
    merges: list[tuple[int, int, int]]
    symbol_count: int

    @staticmethod
    def read(path: str) -> BytePairModel:
        """Load a byte-level BPE tokenizer, rejecting settings that would give incorrect counts."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        normalizers = _steps(config["normalizer"], "normalizers")
        for step in normalizers:
            _normalizer(step)
        if (
            model.get("type", "BPE") != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or any(token["normalized"] and normalizers for token in added_tokens)
            or any(
                _word_ends(np.frombuffer(token["content"].encode(), np.uint8)).any()
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain BPE tokenizer")

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return BytePairModel(
            added_tokens=[token["content"] for token in added_tokens],
            normalizers=normalizers,
            word_pattern=_word_pattern(
                _steps(config["pre_tokenizer"], "pretokenizers")
            ),
            inner_symbols=[vocab[char] for char in _byte_alphabet()],
            final_symbols=[vocab[char + suffix] for char in _byte_alphabet()],
            merges=[
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in pairs
            ],
            symbol_count=max(vocab.values()) + 1,
        )


def count_tokens(text: Column | str, model: BytePairModel) -> Column:
    """Return the token count of the full text as a bigint, or 0 if it is null or empty.

    No BOS or EOS token is added. A special token that appears in the text counts as one token.
    """
    return map_texts(text, partial(_TokenCounter, model), "bigint", _CHUNK_BYTES)


class _TokenCounter:
    def __init__(self, model: BytePairModel) -> None:
        self._model = model
        longest_first = sorted(model.added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._normalizers = [_normalizer(step) for step in model.normalizers]
        self._find_words = regex.compile(model.word_pattern).findall
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(model.word_pattern), "removed", invert=True
        )
        self._counts = SegmentCache(partial(map, self._count_text), pa.int64())
        # Merge ranks, indexed by left and right symbol. The extra empty entry is for _NO_SYMBOL.
        self._ranks: list[dict[int, int]] = [{} for _ in range(model.symbol_count + 1)]
        for rank, (left, right, _) in enumerate(model.merges):
            self._ranks[left][right] = rank

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        segments, segment_ids, offsets = dictionary_encode_segments(
            data, offsets, _word_ends(data)
        )
        counts = self._counts(segments).to_numpy()
        return pa.array(np.diff(np.append(0, counts[segment_ids].cumsum())[offsets]))

    def _count_text(self, text: str) -> int:
        parts = self._added.split(text)
        count = len(parts) - 1
        for part in parts:
            count += sum(map(self._count_word, self._words(part)))
        return count

    def _words(self, text: str) -> Iterable[str]:
        """Normalize the text and split it into words.

        Characters that may vary by Unicode version need the slower ``tokenizers`` implementation.
        """
        if _STABLE_UNICODE_TEXT.fullmatch(text):
            for python_normalizer, _ in self._normalizers:
                text = python_normalizer(text)
            return self._find_words(text)
        for _, hf_normalizer in self._normalizers:
            text = hf_normalizer.normalize_str(text)
        return (word for word, _ in self._splitter.pre_tokenize_str(text))

    def _count_word(self, word: str) -> int:
        model, ranks = self._model, self._ranks
        *inner_bytes, final_byte = word.encode()
        symbols = [model.inner_symbols[byte] for byte in inner_bytes]
        symbols += model.final_symbols[final_byte], _NO_SYMBOL
        num_bytes = len(inner_bytes) + 1
        next_index = list(range(1, num_bytes + 2))
        prev_index = list(range(-1, num_bytes))
        heap = [
            (rank, left)
            for left in range(num_bytes - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)

        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            left_symbol, right_symbol, merged = model.merges[rank]
            if symbols[left] != left_symbol or symbols[right] != right_symbol:
                continue
            num_merges += 1
            before = prev_index[left]
            after = next_index[right]
            symbols[left], symbols[right] = merged, _NO_SYMBOL
            next_index[left], prev_index[after] = after, left
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, (rank, before))
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, (rank, left))
        return num_bytes - num_merges


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the bytes, excluding the last, that are guaranteed to end a word under both patterns.

    These are letters followed by punctuation, and visible characters followed by whitespace.
    """

    def byte_mask(values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(values))[data]

    is_letter = byte_mask(string.ascii_letters.encode())
    # Second bytes of most accented and Cyrillic letters, except those shared with U+00D7 or U+00F7.
    is_letter[1:] |= byte_mask(b"\xc3\xc5\xd0\xd1")[:-1] & ~byte_mask(b"\x97\xb7")[1:]
    is_visible = is_letter | byte_mask(bytes(range(0x21, 0x7F)))
    return (
        is_letter[:-1] & byte_mask(b".,;:!?#$%&*")[1:]
        | is_visible[:-1] & byte_mask(b" \n")[1:]
    )


def _steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _normalizer(
    step: dict,
) -> tuple[Callable[[str], str], tokenizers.normalizers.Normalizer]:
    """Return the Python and Hugging Face ``tokenizers`` implementations of a normalizer step."""
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC"), tokenizers.normalizers.NFC()
        case {"type": "Lowercase"}:
            return str.lower, tokenizers.normalizers.Lowercase()
        case {
            "type": "Replace",
            "pattern": {"Regex": r"\s+" as pattern},
            "content": " ",
        }:
            hf_normalizer = tokenizers.normalizers.Replace(
                tokenizers.Regex(pattern), " "
            )
            return partial(_WHITE_SPACE.sub, " "), hf_normalizer
    raise ValueError(f"unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False}] if steps[0].get(
            "use_regex", True
        ):
            return _SPACED_WORDS
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (_SPACED_WORDS, _BARE_WORDS):
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
