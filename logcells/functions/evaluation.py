"""Helpers to evaluate an expensive expression only once per row.

Spark inlines an expression everywhere it is referenced, including in filters and loops over
exploded rows. For JSON parsing or hashing, this multiplies the cost of a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, using a one-row generator to block predicate pushdown."""
    return df.select("*", F.inline(F.array(struct)))
