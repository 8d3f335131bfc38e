"""A secondary index from account and device IDs to event rows.

A salted key hashes all four IDs together with the event type, so events can't be looked up by a
single ID. The index is a separate cell table with one row per ID and event, keyed as::

    <md5 of "u:" or "t:" plus the ID>|<event time>|<event hash>

The qualifier is the name of the ID field, and the value is the event's row key. Rows for an ID are
contiguous and ordered by time. A hot ID produces many small rows rather than one wide row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcells.functions import keys
from logcells.functions.text import not_blank
from logcells.functions.times import to_millis_text
from logcells.operators.versions import current_cells
from logcells.sinks.cell_table import CellTable, select_stored_columns
from logcells.sinks.commit_log import Commit


def build_index(versions: DataFrame, index: CellTable) -> Commit:
    """Rebuild the index with one entry per current ID of each event row in ``versions``."""
    row_key = F.col("row_key")
    qualifier = F.col("qualifier")
    id_prefix = F.create_map(
        *(F.lit(text) for pair in keys.ID_KINDS.items() for text in pair)
    )[qualifier]
    event_time = keys.key_time(row_key)
    index_key = F.concat_ws(
        "|",
        F.md5(F.concat(id_prefix, "cell_value")),
        to_millis_text(event_time),
        keys.key_hash(row_key),
    )
    entries = (
        current_cells(
            versions.filter(qualifier.isin(*keys.ID_FIELDS) & event_time.isNotNull())
        )
        .filter(not_blank(F.col("cell_value")))
        .select(index_key.alias("row_key"), qualifier, row_key.alias("cell_value"))
    )
    return index.rewrite(
        "index", lambda _: select_stored_columns(entries), resolved=True
    )


def look_up_event_keys(index: CellTable, id_field: str, id_value: str) -> DataFrame:
    """Return row keys of events with the ID in ``id_field`` or its paired field (e.g. uid2)."""
    digest = hashlib.md5((keys.ID_KINDS[id_field] + id_value).encode()).hexdigest()
    entries = current_cells(index.versions_between(f"{digest}|", f"{digest}}}"))
    return entries.select(F.col("cell_value").alias("row_key")).distinct()
