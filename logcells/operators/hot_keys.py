"""Skew-resistant joins and group aggregations.

Rows are salted, and the other side of the join gets one row per observed key and salt. This spreads
hot keys across all tasks without replicating rare keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT = "_hot_key_salt"

# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4
_SAMPLES_PER_PARTITION = 50


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table of any size that has one row per key.

    ``salt_by`` names a column that varies among rows with the same key. Scans ``df`` twice.
    """
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, _SALT], "left").drop(_SALT)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggs: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add group aggregates to each row, like a window function. Rows with a null key get nulls.

    ``aggs`` maps each output column to an aggregate function and its input. The function must be
    able to merge its own partial results, as ``sum`` and ``min`` can. See :func:`salted_left_join`
    for ``salt_by``.
    """
    salted = _with_salt(df, salt_by)
    partial_aggs = salted.groupBy(*keys, _SALT).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    return salted.join(
        partial_aggs.withColumns(final_aggs), [*keys, _SALT], "left"
    ).drop(_SALT)


def partition_sample(
    df: DataFrame, row_count: int, num_partitions: int | None
) -> DataFrame:
    """Sample a fixed expected number of rows per target partition.

    ``num_partitions`` falls back to the session's shuffle partition count.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.sample(
        min(1.0, num_partitions * _SAMPLES_PER_PARTITION / max(row_count, 1)), seed=0
    )


def find_hot_key_hashes(sample: DataFrame, key: str) -> list[int]:
    """Return the hashes of keys that exceed one partition's share of a :func:`partition_sample`.

    The result size is therefore roughly bounded by the number of partitions.
    """
    counts = sample.groupBy(F.xxhash64(key).alias("key_hash")).count()
    hot_keys = counts.filter(F.col("count") > _SAMPLES_PER_PARTITION)
    return sorted(row.key_hash for row in hot_keys.collect())


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        _SALT, F.pmod(F.xxhash64(salt_by), _SALTS_PER_PARTITION * num_partitions)
    )
