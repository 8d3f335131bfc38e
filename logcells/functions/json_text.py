"""Extract JSON values as text, preserving each token's original representation.

Strings yield their content; other values yield their JSON with no whitespace between tokens.
``from_json`` comes close, but normalizes some tokens: ``1.50`` becomes ``1.5``, long decimals lose
precision, and nested strings are escaped differently. Documents that may contain such tokens are
therefore masked before parsing, and the extracted values are unmasked afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logcells.functions.evaluation import bind_once

_NUMBER = r"[-\d][-+.\deE]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Numbers guaranteed to round-trip: integers, and short decimals without redundant zeros.
_SAFE_NUMBER = r"-?[1-9]\d*+|0|-?\d{1,7}+\.(?:\d{0,2}[1-9]|0)"
_UNSAFE_NUMBER = rf"[:,\[]\s*+(?=[-\d])(?!(?:{_SAFE_NUMBER})[,}}\]\s])"


def is_round_trip_safe(document: Column) -> Column:
    """Check whether ``from_json`` preserves every token of a valid document.

    Most documents pass a fast scan. The rest are parsed, re-serialized and compared.
    """
    is_ascii = F.length(document) == F.octet_length(document)
    passes_fast_check = (
        is_ascii & ~document.contains("\\") & ~document.rlike(_UNSAFE_NUMBER)
    )
    space = F.lit(" ")
    reserialized = F.get_json_object(document, "$")
    round_trips = F.replace(reserialized, space).eqNullSafe(F.replace(document, space))
    has_surrogate = document.contains("\\uD")
    return passes_fast_check | (~has_surrogate & round_trips)


def mask(document: Column) -> Column:
    r"""Double-escape all escape sequences and convert each number to a string ending in ``\#``.

    ``\#`` is not a JSON escape, so no string in a valid document can be mistaken for a number.
    """
    escaped = F.regexp_replace(document, r'(\\["\\])|\\', r"\\\\$1")
    next_number_pattern = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})'
    return F.regexp_replace(escaped, next_number_pattern, r'$1"$2\\\\#"')


def members(masked_object: Column) -> Column:
    """Parse a masked object into a map of unmasked keys to masked values.

    An unpaired surrogate decodes as ``?``, so keys can collide. In that case the last one is kept.
    """
    entries = F.transform(
        F.map_entries(F.from_json(masked_object, "map<string,string>")),
        lambda entry: F.struct(unmask(entry.key).alias("key"), entry.value),
    )
    return F.map_from_entries(
        F.reverse(bind_once(F.reverse(entries), _deduplicate_keys))
    )


def elements(masked_array: Column) -> Column:
    """Parse a masked array, leaving its elements masked."""
    return F.from_json(masked_array, "array<string>")


def unmask(value: Column) -> Column:
    """Restore the text of a masked key, member or element. A JSON null yields null."""
    numbers_restored = F.regexp_replace(value, rf'"({_NUMBER})\\\\#"', "$1")
    escaped = F.regexp_replace(numbers_restored, r'\\(.)|(")', r"\\$1$2")
    unescaped = elements(F.concat(F.lit('["'), escaped, F.lit('"]')))[0]
    return (
        F.when(~value.contains("\\"), value)
        .when(value.rlike(rf"\A{_NUMBER}\\#\z"), F.substring_index(value, "\\", 1))
        .otherwise(unescaped)
    )


def member_texts(masked_object: Column) -> Column:
    """Parse a masked object into a map with both keys and values unmasked."""
    return F.transform_values(members(masked_object), lambda _, value: unmask(value))


def _deduplicate_keys(entries: Column) -> Column:
    def keep_first_per_key(keys: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: F.array_position(keys, entry.key) == i + 1
        )

    return bind_once(entries.key, keep_first_per_key)
