"""Reports and models on the ad records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logcells.plans import models
from logcells.reports import ads, estimates
from logcells.sources.datasets import read_dataset
from logcells.storage import scratch_folder

TRAINING_CUTOFF = datetime(2025, 3, 11)


def ad_delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily impressions, clicks, installs and users from creative to all advertisers."""
    return ads.delivery_rollup(read_dataset(spark, data_dir, "ad_records"))


def ad_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per advertiser at each funnel stage: impression, click, install and payment."""
    return ads.conversion_funnel(read_dataset(spark, data_dir, "ad_records"))


def ad_install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click that each install is attributed to."""
    return ads.install_attribution(read_dataset(spark, data_dir, "ad_records"))


def ad_event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ad event with its account's stored attributes as of the event time."""
    records = read_dataset(spark, data_dir, "ad_records")
    return ads.event_profiles(records, read_dataset(spark, data_dir, "stored_cells"))


def approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users each advertiser reached per day and over the trailing week."""
    return estimates.ad_reach(read_dataset(spark, data_dir, "ad_records"))


def invalid_traffic_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each event at or after ``cutoff`` is invalid traffic."""
    records = read_dataset(spark, data_dir, "ad_records")
    return models.score_invalid_traffic(
        records, cutoff, scratch_folder(spark, "model")
    ).scores


def click_rate_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the click probability of each impression at or after ``cutoff``."""
    records = read_dataset(spark, data_dir, "ad_records")
    return models.score_click_rate(
        records, cutoff, scratch_folder(spark, "model")
    ).scores
