"""Ad delivery, conversion and attribution reports over the fixed-schema ad records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells.functions.text import not_empty
from logcells.functions.times import epoch_seconds
from logcells.operators import ad_records
from logcells.operators.as_of import nearest_match, rows_as_of
from logcells.storage import materialize

# The ad hierarchy, from coarsest to finest level.
AD_LEVELS = ("advertiser", "ad_plan", "ad_group", "creative")

# Maps each funnel stage's event type to its user count column, in funnel order.
FUNNEL_STAGES = {
    "show": "shown_users",
    "click": "clicked_users",
    "install": "installed_users",
    "pay": "paid_users",
}

ATTRIBUTION_SECONDS = 86_400


def delivery_rollup(records: DataFrame) -> DataFrame:
    """Roll up daily impressions, clicks, installs and users at each level of the ad hierarchy.

    ``depth`` ranges from 0 (all ads) to the creative level. Traffic flagged as invalid is counted
    separately and excluded from all other metrics.
    """

    def count_events(condition: Column) -> Column:
        return F.sum(F.when(condition, 1).otherwise(0))

    is_invalid = _is_invalid()
    events = ad_records.with_event_time(records).select(
        "ad_event_id",
        F.col("event_time").cast("date").alias("event_day"),
        *AD_LEVELS,
        is_invalid.alias("invalid"),
        F.when(~is_invalid, F.col("event_type")).alias("event_type"),
        F.when(~is_invalid & not_empty(F.col("uid")), F.col("uid")).alias("uid"),
    )
    grouping_sets = [
        ["event_day", *AD_LEVELS[:depth]] for depth in range(len(AD_LEVELS) + 1)
    ]
    metrics = {
        "invalid_events": count_events(F.col("invalid")),
        "show_count": count_events(F.col("event_type") == "show"),
        "click_count": count_events(F.col("event_type") == "click"),
        "install_count": count_events(F.col("event_type") == "install"),
        "user_count": F.count_distinct("uid"),
    }
    return (
        events.distinct()
        .groupingSets(grouping_sets, "event_day", *AD_LEVELS)
        .agg(
            (len(AD_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("event_day", "depth", *AD_LEVELS, *metrics)
        .withColumn("click_rate", F.try_divide("click_count", "show_count"))
    )


def conversion_funnel(records: DataFrame) -> DataFrame:
    """Count users per advertiser who reach impression, click, install and payment, in that order.

    A user's full event history is never collected into one array. Events are deduplicated by second
    and stage, and each hour is reduced to a small state transition table that maps the stages
    completed before the hour to those completed after it. A user's tables are then applied in order.
    """
    stage_count = len(FUNNEL_STAGES)
    stage = F.array_position(F.lit(list(FUNNEL_STAGES)), F.col("event_type")) - 1
    second = epoch_seconds(F.col("event_time"))
    second_of_hour = F.pmod(second, F.lit(3600))
    event_code = F.when(stage >= 0, second_of_hour * stage_count + stage)

    def advance_stage(completed: Column, next_code: Column) -> Column:
        return F.when(next_code % stage_count == completed, completed + 1).otherwise(
            completed
        )

    transitions = F.transform(
        F.lit(list(range(stage_count + 1))),
        lambda initial: F.aggregate("marks", initial, advance_stage),
    )
    hourly_transitions = F.sort_array(
        F.collect_list(F.struct("hour", transitions.alias("exits")))
    )
    user_counts = [
        F.count_if(F.col("done") > i).alias(name)
        for i, name in enumerate(FUNNEL_STAGES.values())
    ]
    return (
        ad_records.with_event_time(records)
        .filter(not_empty(F.col("uid")) & not_empty(F.col("advertiser")))
        .groupBy("advertiser", "uid", (second - second_of_hour).alias("hour"))
        .agg(F.sort_array(F.collect_set(event_code)).alias("marks"))
        .groupBy("advertiser", "uid")
        .agg(
            F.aggregate(
                hourly_transitions, F.lit(0), lambda acc, hour: hour.exits[acc]
            ).alias("done")
        )
        .groupBy("advertiser")
        .agg(*user_counts)
    )


def event_profiles(records: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each distinct event to the stored row for its ``uid``, with the row's timestamp."""
    events = ad_records.with_event_time(records).select(
        F.col("ad_event_id").alias("event_id"),
        F.col("uid").alias("row_key"),
        "event_time",
    )
    profiles = rows_as_of(materialize(events.distinct(), "events"), versions)
    return profiles.toDF("ad_event_id", "profile", "profile_at")


def install_attribution(
    records: DataFrame, lookback_seconds: int = ATTRIBUTION_SECONDS
) -> DataFrame:
    """Attribute each install to the last valid click by the same user for the same app.

    The attribution window is ``lookback_seconds``, one day by default.
    """
    is_install = F.col("event_type") == "install"
    is_valid_click = (F.col("event_type") == "click") & ~_is_invalid()
    join_keys = ["uid", "redirect_app_id"]
    click_columns = ["creative", "flow_owner"]
    timeline = ad_records.build_timeline(
        records, is_install, is_valid_click, join_keys + click_columns
    )
    return nearest_match(
        timeline, join_keys, lookback_seconds, carry=click_columns
    ).select(
        F.col("event_id").alias("install_id"),
        F.col("match.event_id").alias("click_id"),
        "match.creative",
        "match.flow_owner",
        (F.col("second") - F.col("match.second")).alias("lag_seconds"),
    )


def _is_invalid() -> Column:
    return F.col("valid_flag").eqNullSafe(ad_records.INVALID)
