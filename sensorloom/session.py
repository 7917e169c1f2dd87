"""Spark session creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.RLock()


def build_session(app_name: str = "sensorloom") -> SparkSession:
    """Get or create a session. Master, memory and directories are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own views and functions, using the parent config plus ``overrides``."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def partitions_raised(spark: SparkSession, least: int) -> Iterator[bool]:
    """Temporarily use a minimum of ``least`` shuffle partitions. Yield True if the count increased."""
    with _SETTINGS_LOCK:
        if least <= int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)):
            yield False
            return
        previous_value = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, str(least))
        try:
            yield True
        finally:
            if previous_value is None:
                spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)
            else:
                spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, previous_value)
