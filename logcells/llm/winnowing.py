"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Every n-gram of ``gram_words`` words is hashed, and the minimum of every ``window`` consecutive
hashes is selected with its position. Two texts that share ``gram_words + window - 1`` consecutive
words are guaranteed to share a selected hash, and about ``2 / (window + 1)`` of all hashes are
selected. No shuffle is required.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions.evaluation import bind_once

GRAM_WORDS = 5
WINDOW = 8

# A token is a run of characters other than whitespace, punctuation and common symbols, or a single
# kana or ideograph, since those scripts have no spaces.
_SEPARATORS = "".join(
    f"\\{char}" for char in string.punctuation + string.whitespace + "\xa0«»¡¿"
)
_WORD = rf"[^{_SEPARATORS}\u2000-\u9fff]+|[\u3040-\u9fff]"


def words(text: Column | str) -> Column:
    """Split text into the tokens that positions index, ignoring case, spacing and punctuation."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)


def winnow(
    docs: DataFrame, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Return one row per selected ``hash`` of each full ``text``, with its word ``position``.

    Positions are zero-based, and ties within a window go to the rightmost hash. Text shorter than
    an n-gram or a window is treated as a single one. Text with no words, including null, yields one
    row of nulls. Rows are processed independently. The two output columns replace ``text`` and any
    existing columns with the same names; all other columns are preserved.
    """
    if not 1 <= gram_words <= 32 or not 2 <= window <= 64:
        raise ValueError("gram_words must be from 1 to 32, and window from 2 to 64")
    hashes = F.col("hashes")
    pad_length = F.when(F.size(hashes) > 0, gram_words - F.size(hashes))
    last_start = F.greatest(F.size(hashes) - gram_words - window + 1, F.lit(0))
    # Aliasing passthrough columns avoids name collisions and lets Spark track their partitioning.
    passthrough = {
        f"other_{index}": (docs[index], name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in ("text", "position", "hash")
    }
    windows = (
        docs.select(
            *(
                column.alias(temp_name)
                for temp_name, (column, _) in passthrough.items()
            ),
            F.transform(words("text"), lambda word: F.xxhash64(word)).alias("hashes"),
        )
        .withColumn("hashes", F.concat(F.array_repeat(F.lit(0), pad_length), hashes))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    )
    restored_cols = (
        F.col(temp_name).alias(name) for temp_name, (_, name) in passthrough.items()
    )
    return _with_grams(windows, gram_words, window).select(
        *restored_cols, F.inline(_new_minimum(window))
    )


def fingerprint() -> Column:
    """Aggregate a text's :func:`winnow` rows into an array sorted by position."""
    return F.sort_array(
        F.collect_list(F.when(F.isnotnull("hash"), F.struct("position", "hash")))
    )


def likeness(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""

    def jaccard(pair: Column) -> Column:
        intersection = F.array_intersect(pair[0], pair[1])
        union = F.array_union(pair[0], pair[1])
        return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))

    return bind_once(F.array(a.hash, b.hash), jaccard)


def matches(a: Column, b: Column) -> Column:
    """Return each shared hash's ``position`` in ``a`` and ``other_position`` in ``b``."""

    def find_matches(b_hashes: Column) -> Column:
        def pair_positions(entry: Column) -> Column:
            other = F.get(b, (F.array_position(b_hashes, entry.hash) - 1).cast("int"))
            return F.struct(
                entry.position.alias("position"), other.position.alias("other_position")
            )

        return F.filter(
            F.transform(a, pair_positions),
            lambda pair: F.isnotnull(pair.other_position),
        )

    return bind_once(b.hash, find_matches)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint, lambda entry: F.concat_ws(":", entry.position, F.hex(entry.hash))
    )
    return F.array_join(pairs, " ")


def _with_grams(windows: DataFrame, gram_words: int, window: int) -> DataFrame:
    """Add rolling shift-XOR hashes of each window's n-grams and the preceding one, ``gram_0``.

    Each step is a projection, and Spark compiles them into one loop body. Array functions would be
    interpreted, at several times the cost.
    """

    def get_word_hash(offset: int) -> Column:
        word_hash = F.get("hashes", F.col("start") + (offset - 1))
        return word_hash if offset else F.zeroifnull(word_hash)

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return F.shiftleft(acc, 1).bitwiseXOR(word_hash)

    windows = windows.withColumn(
        "gram_0", reduce(update_hash, map(get_word_hash, range(gram_words)))
    )
    for step in range(window):
        suffix_hash = F.col(f"gram_{step}").bitwiseXOR(
            F.shiftleft(get_word_hash(step), gram_words - 1)
        )
        windows = windows.withColumn(
            f"gram_{step + 1}",
            update_hash(suffix_hash, get_word_hash(step + gram_words)),
        )
    return windows


def _new_minimum(window: int) -> Column:
    """Return a window's rightmost minimum in an array, or null if the previous window chose it."""
    outgoing, *overlap, incoming = (F.col(f"gram_{step}") for step in range(window + 1))
    start = F.col("start")
    min_hash = F.least(*overlap, incoming)
    from_right = reversed(list(enumerate([*overlap, incoming])))
    position = F.coalesce(
        *(F.when(gram == min_hash, start + offset) for offset, gram in from_right)
    )
    is_new = (start == 0) | (outgoing < min_hash) | (incoming == min_hash)
    return F.when(
        is_new, F.array(F.struct(position.alias("position"), min_hash.alias("hash")))
    )
