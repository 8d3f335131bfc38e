"""String predicates, literals and hash functions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null.

    Whitespace covers more than ``trim`` removes: it includes tabs, ASCII separators and
    Unicode spaces, but not non-breaking spaces.
    """
    return text.rlike(r"\P{javaWhitespace}").eqNullSafe(True)


def not_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_blank(text: Column) -> Column:
    """Replace blank strings with null, leaving other values untrimmed."""
    return F.when(not_blank(text), text)


def text_array(texts: Iterable[str | None]) -> Column:
    """Build a constant array, sent to the JVM in one call (``lit`` makes several per element)."""
    return F.from_json(F.lit(json.dumps(list(texts))), "array<string>")


def md5_of_slice(data: Column, offset: Column | int, length: Column | int) -> Column:
    """Return the lowercase hex MD5 of ``length`` bytes at ``offset``, encoding strings as UTF-8."""
    return F.md5(F.substring(data.cast("binary"), offset + 1, length))


def content_digest(text: Column) -> Column:
    """Return a collision-resistant 32-byte digest to shuffle or store in place of a long string."""
    return F.unhex(F.sha2(text, 256))
