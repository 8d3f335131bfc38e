"""Binary search over constant boundaries, to assign rows to ranges without a join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions.evaluation import with_struct_fields
from logcells.functions.text import text_array


def with_range_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    bounds: Sequence[str],
    to_array: Callable[[Sequence[str]], Column] = text_array,
) -> DataFrame:
    """Add a column counting the ascending ``bounds`` that are less than or equal to ``value``.

    ``to_array`` converts a subset of the bounds to an array literal of the value's type.

    Each step computes one bit of the count from the bounds at one level of the search tree.
    The steps are projections, which Spark compiles into one loop body; with ``aggregate``
    they would be interpreted, at several times the cost.
    """
    search_key = F.col("_sought")
    index = F.col("_found")
    search_df = df.withColumns({"_sought": value, "_found": F.lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        level_bounds = to_array(bounds[(1 << bit) - 1 :: 2 << bit])
        at_or_above_bound = (F.get(level_bounds, index) <= search_key).eqNullSafe(True)
        search_df = search_df.withColumn(
            "_found", 2 * index + at_or_above_bound.cast("int")
        )
    return with_struct_fields(search_df, F.struct(index.alias(output_col))).drop(
        "_sought", "_found"
    )
