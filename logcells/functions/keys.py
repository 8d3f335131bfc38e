"""Build and parse salted row keys: ``hh|yyyy-MM-dd HH:mm:ss:SSS|hhhhhh``.

The eight hex digits are a prefix of the event's identity hash. The first two are the salt, which
distributes writes across 256 key ranges; within a salt, rows are ordered by time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from logcells.functions.text import md5_of_slice, not_blank, or_empty
from logcells.functions.times import CLOCK_PATTERN, DATE_PATTERN, to_millis_text

# The account and device ids that, with the event type, make up an identity.
ID_FIELDS = ("uid", "uid2", "tid", "tid2")

# Namespace prefixes keep accounts and devices distinct even when their ids are equal.
ID_KINDS = {"uid": "u:", "uid2": "u:", "tid": "t:", "tid2": "t:"}

SALTS = tuple(f"{number:02x}" for number in range(256))
SALTED_KEY_LENGTH = 33

_SALTED_KEY = (
    rf"\A[0-9a-f]{{2}}\|{DATE_PATTERN} {CLOCK_PATTERN}:\d{{3}}\|[0-9a-f]{{6}}\z"
)


def has_identity(ids: Sequence[Column]) -> Column:
    """Check whether at least one id is non-blank."""
    return reduce(or_, map(not_blank, ids))


def identity_text(ids: Sequence[Column], event_type: Column) -> Column:
    """Build ``uid|uid2|tid|tid2|type``. Nulls become empty; nothing is trimmed or escaped."""
    return F.concat_ws("|", *map(or_empty, (*ids, event_type)))


def identity_hash(identity: Column) -> Column:
    """Return the hex MD5 of an identity's first N UTF-8 bytes, N being its UTF-16 code unit count.

    This truncates non-ASCII identities, but is required for compatibility with existing keys:
    hashing the full string would map an event to a different row than before.
    """
    utf16_units = F.shiftright(F.octet_length(F.encode(identity, "UTF-16BE")), 1)
    return md5_of_slice(identity, 0, utf16_units)


def salt(hash_or_key: Column) -> Column:
    """Extract the first two hex digits of an identity hash or salted key."""
    return F.substring(hash_or_key, 1, 2)


def salted_key(hash_hex: Column, timestamp: Column) -> Column:
    """Build an event's row key from its identity hash and timestamp."""
    return F.concat_ws(
        "|", salt(hash_hex), to_millis_text(timestamp), F.substring(hash_hex, 3, 6)
    )


def key_hash(row_key: Column) -> Column:
    """Extract the eight hash digits from a salted key."""
    return F.concat(salt(row_key), F.substring(row_key, 28, 6))


def key_time(row_key: Column) -> Column:
    """Parse a salted key's timestamp; return null if the key format or timestamp is invalid."""
    timestamp_str = F.overlay(F.substring(row_key, 4, 23), F.lit("."), 20)
    return F.when(row_key.rlike(_SALTED_KEY), timestamp_str.try_cast("timestamp_ntz"))


def key_time_text(row_key: Column) -> Column:
    """Extract a salted key's timestamp in the ``time`` cell format, ``yyyy-MM-ddTHH:mm:ss``."""
    return F.overlay(F.substring(row_key, 4, 19), F.lit("T"), 11)


def key_hour(row_key: Column) -> Column:
    """Extract ``yyyy-MM-dd HH``, which sorts chronologically. Assumes the key is salted."""
    return F.substring(row_key, 4, 13)
