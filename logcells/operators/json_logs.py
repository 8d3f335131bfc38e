"""Validate and parse JSON log lines.

Example line, where ``device``, ``ext`` and the list items accept arbitrary keys::

    {"ti": 1741454831795,
     "data": {"v": "1.8.4", "v2": "2.0.0",
              "device": {"os": "..."},
              "ext": {"uid": "...", "tid": "...", "type": "show", "list": [{"pos": 1}]}}}

Every function takes a DataFrame with a ``raw_line`` column and preserves its other columns. Lines
are validated as variants, because only variant parsing rejects duplicate keys and distinguishes an
object from a JSON-encoded string. Only lines that pass are parsed into strings, using
``from_json``, which is much faster for this and doesn't sort nested keys.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions import json_text, keys
from logcells.functions.evaluation import bind_once, with_struct_fields
from logcells.functions.text import not_blank
from logcells.functions.times import UTC, change_zone, from_epoch_millis
from logcells.schema import ACCEPTED

# Validation statuses of lines that lack a usable timestamp or data object.
NO_ENVELOPE_VERDICTS = ("blank_line", "malformed", "no_data", "no_time")

LIST_KEY = "list"

# Casting a variant to this schema yields null for each field that is missing or has the wrong type.
_SHAPE_SCHEMA = (
    "struct<data: struct<device: struct< >, ext: struct<list: array<struct< >>>>>"
)
_TEXT_FIELDS_SCHEMA = "data struct<v: string, v2: string, device: map<string,string>, ext: map<string,string>>"


def validate(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: the first failed rule, or ``accepted``. Invalid lines never raise.

    Also adds the intermediate results: ``document`` (the line as a variant), ``shape`` (which of
    its fields are objects) and ``event_time`` (UTC).
    """
    df = lines.withColumn("document", F.try_parse_json("raw_line"))
    df = df.withColumns({"shape": _get_field("$", _SHAPE_SCHEMA), "millis": _millis()})
    df = df.withColumn("event_time", from_epoch_millis(F.col("millis"))).drop("millis")
    return with_struct_fields(df, _verdict())


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Validate lines and return those that pass every rule."""
    return validate(lines).filter(F.col("verdict") == ACCEPTED)


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse ``v``, ``v2``, ``device`` and ``ext`` from lines that have a timestamp and data.

    Values are strings. Maps are null unless their source is an object, and ``ext`` omits its list.
    """
    df = _with_text_fields(
        validate(lines).filter(~F.col("verdict").isin(*NO_ENVELOPE_VERDICTS))
    )
    return df.withColumn("ext", F.map_filter("ext", lambda key, _: key != LIST_KEY))


def parse_events(lines: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the accepted lines with parsed fields and row keys; see :func:`parse_validated`."""
    return parse_validated(filter_accepted_lines(lines), zone)


def parse_validated(validated: DataFrame, zone: str = UTC) -> DataFrame:
    """Add parsed fields and row keys to accepted lines. Others pass through with null ``items``.

    ``v``, ``v2``, ``device`` and ``ext`` hold string values. ``items`` holds the objects in the
    list, ``item_count`` their count and ``item_indexes`` their positions. ``row_key`` is built from
    ``identity_hash`` (the hash of ``identity_text``) and the event time in time zone ``zone``.
    """
    df = _with_text_fields(validated).withColumns(
        {**_item_columns(), "identity_text": _identity()}
    )
    df = df.withColumn("identity_hash", keys.identity_hash(F.col("identity_text")))
    return with_struct_fields(df, _row_key(zone))


def _with_text_fields(validated: DataFrame) -> DataFrame:
    return with_struct_fields(
        validated.withColumn("is_plain", _is_directly_parsable()), _text_fields()
    )


def _get_field(path: str, data_type: str) -> Column:
    return F.try_variant_get("document", path, data_type)


# The expressions below take hundreds of JVM calls to build, so they are cached.


@cache
def _verdict() -> Column:
    """Build the validation status expression, with rules in evaluation order."""
    ids = [_get_field(f"$.data.ext.{name}", "string") for name in keys.ID_FIELDS]
    is_not_array = F.isnull("shape.data.ext.list")
    parse_error = F.when(not_blank(F.col("raw_line")), "malformed").otherwise(
        "blank_line"
    )
    status = (
        F.when(F.isnull("shape"), parse_error)
        .when(F.isnull("shape.data"), "no_data")
        .when(F.isnull("event_time"), "no_time")
        .when(F.isnull("shape.data.ext"), "no_ext")
        .when(
            is_not_array & _get_field("$.data.ext.list", "variant").isNull(), "no_list"
        )
        .when(~keys.has_identity(ids), "no_identity")
        .when(~not_blank(_get_field("$.data.ext.type", "string")), "no_type")
        .when(is_not_array, "bad_list")
        .when(_has_bad_device(), "bad_device")
        .otherwise(ACCEPTED)
    )
    return F.struct(status.alias("verdict"))


@cache
def _millis() -> Column:
    """Parse ``ti`` as epoch milliseconds from a number (truncated) or a quoted integer."""
    is_number = F.schema_of_variant(_get_field("$.ti", "variant")).rlike(
        r"\A(BIGINT|DECIMAL|DOUBLE)"
    )
    is_quoted_integer = _get_field("$.ti", "string").rlike(r"\A[-+]?\d+\z")
    return F.when(is_number | is_quoted_integer, _get_field("$.ti", "bigint"))


@cache
def _has_bad_device() -> Column:
    return (
        F.isnull("shape.data.device")
        & _get_field("$.data.device", "variant").isNotNull()
    )


@cache
def _is_directly_parsable() -> Column:
    """Check whether a single ``from_json`` with the expected schema parses the line losslessly."""
    matches_schema = F.isnotnull("shape.data.ext") & (
        (F.col("verdict") == ACCEPTED) | F.isnotnull("shape.data.device")
    )
    return matches_schema & json_text.is_round_trip_safe(F.col("raw_line"))


@cache
def _text_fields() -> Column:
    """Parse ``data`` fields as strings, masking the rare lines that aren't directly parsable."""

    def unmask_fields(data: Column) -> Column:
        def parse_map(name: str) -> Column:
            return json_text.member_texts(
                F.when(F.isnotnull(f"shape.data.{name}"), data[name])
            )

        return F.struct(
            *(json_text.unmask(data[name]).alias(name) for name in ("v", "v2")),
            *(parse_map(name).alias(name) for name in ("device", "ext")),
        )

    masked_data = json_text.members(
        json_text.members(json_text.mask(F.col("raw_line")))["data"]
    )
    return F.when(
        F.col("is_plain"), F.from_json("raw_line", _TEXT_FIELDS_SCHEMA)["data"]
    ).when(F.isnotnull("shape.data"), bind_once(masked_data, unmask_fields))


@cache
def _item_columns() -> dict[str, Column]:
    elements = F.col("shape.data.ext.list")
    list_json = F.col("ext")[LIST_KEY]
    indexes = F.array_compact(
        F.transform(elements, lambda item, i: F.when(item.isNotNull(), i))
    )
    item_count = F.size(F.array_compact(elements))

    def extract_objects(masked: Column) -> Column:
        return F.transform(indexes, lambda index: json_text.member_texts(masked[index]))

    can_parse_directly = F.col("is_plain") & (item_count == F.size(elements))
    items = (
        F.when(F.col("verdict") != ACCEPTED, None)
        .when(can_parse_directly, F.from_json(list_json, "array<map<string,string>>"))
        .otherwise(
            bind_once(json_text.elements(json_text.mask(list_json)), extract_objects)
        )
    )
    return {"items": items, "item_count": item_count, "item_indexes": indexes}


@cache
def _identity() -> Column:
    ext = F.col("ext")
    return keys.identity_text([ext[name] for name in keys.ID_FIELDS], ext["type"])


@cache
def _row_key(zone: str) -> Column:
    local_time = change_zone(F.col("event_time"), UTC, zone)
    return F.struct(
        keys.salted_key(F.col("identity_hash"), local_time).alias("row_key")
    )
