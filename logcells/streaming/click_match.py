"""Attribute streaming ad clicks to the impressions (``show`` events) that led to them.

An impression may arrive arbitrarily long after its click. A stream-stream join would have to keep
all events in state, and would pair each click of a high-volume user with all their impressions.
Instead, events are partitioned by day and each batch recomputes matches only around its own event
times. New data can only improve a click's match, so keeping the best match so far is correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logcells import storage
from logcells.operators import ad_records
from logcells.operators.ad_records import CLICK_KEYS, CLICK_SECONDS
from logcells.operators.as_of import nearest_match
from logcells.operators.hot_keys import salted_left_join
from logcells.sinks.commit_log import CommitLog
from logcells.streaming.batches import DailyDataset, for_each_batch_once

_DAY_SECONDS = 86_400
_MATCH_SCHEMA = "click_id bigint, show_id bigint, lag_seconds bigint"


def match_clicks(
    records: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the matches table at ``path`` from a stream of ad records."""
    matches = _open_matches_dataset(records.sparkSession, path)
    log = matches.log

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        is_click, is_show = (
            F.col("event_type") == event_type for event_type in ("click", "show")
        )
        new_df = ad_records.build_timeline(batch_df, is_click, is_show, CLICK_KEYS)
        events = DailyDataset(log, "events", new_df.schema, lambda df: df.distinct())
        event_paths = events.write(new_df.select("*", _epoch_day()))
        new_df = storage.read_parquet(
            log.spark, list(event_paths.values()), new_df.schema
        )
        stored_df = events.parts(
            day + offset for day in event_paths for offset in (-1, 0, 1)
        )
        matches_df = nearest_match(
            _add_match_candidates(new_df, stored_df), CLICK_KEYS, CLICK_SECONDS
        ).select(
            F.col("event_id").alias("click_id"),
            F.col("match.event_id").alias("show_id"),
            (F.col("second") - F.col("match.second")).alias("lag_seconds"),
            _epoch_day(),
        )
        match_paths = matches.write(matches_df)
        log.commit(
            commit_name, events.folders(event_paths) | matches.folders(match_paths)
        )
        for partition in (
            *map(events.of_day, event_paths),
            *map(matches.of_day, match_paths),
        ):
            partition.fold_if_due(commit_name)

    return for_each_batch_once(records, log, "click-match", process_batch, interval)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return each click with its latest impression and lag in seconds, or nulls if unmatched."""
    return _best_match_per_click(_open_matches_dataset(spark, path).parts())


def _open_matches_dataset(spark: SparkSession, path: str) -> DailyDataset:
    return DailyDataset(
        CommitLog(spark, path), "matches", _MATCH_SCHEMA, _best_match_per_click
    )


def _best_match_per_click(matches: DataFrame) -> DataFrame:
    best_match = F.max(F.struct(-F.col("lag_seconds"), "show_id", "lag_seconds")).alias(
        "best"
    )
    clicks = matches.groupBy("click_id").agg(best_match)
    return clicks.select("click_id", "best.show_id", "best.lag_seconds")


def _time_bucket() -> Column:
    """Bucket time by the attribution window, so matches fall in the same or adjacent buckets."""
    return F.floor(F.col("second") / CLICK_SECONDS).alias("slot")


def _epoch_day() -> Column:
    return F.floor(F.col("second") / _DAY_SECONDS).alias("day")


def _add_match_candidates(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union the new events with the stored events that could match them."""
    is_show = F.col("is_candidate")
    match_buckets = F.array(
        _time_bucket(), _time_bucket() + F.when(is_show, 1).otherwise(-1)
    )
    join_keys = new_df.select(
        *CLICK_KEYS,
        (~is_show).alias("is_candidate"),
        F.explode(match_buckets).alias("slot"),
    )
    lookup = join_keys.distinct().withColumn("is_sought", F.lit(True))
    joined = salted_left_join(
        stored_df.select("*", _time_bucket()), lookup, join_keys.columns, "event_id"
    )
    candidates = joined.filter("is_sought").select(new_df.columns)
    return storage.materialize(new_df.union(candidates), "click-timeline")
