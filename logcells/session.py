"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "logcells",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, with the Spark UI disabled unless ``settings`` enables it.

    No job depends on a session setting such as the time zone, so resource sizing and all other
    configuration are left to ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> AbstractContextManager[None]:
    """Temporarily apply tuning defaults without overriding values that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    return changed_settings(spark, {key: settings[key] for key in unset_keys})


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override settings. This affects all threads that share the session."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
