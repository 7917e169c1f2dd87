"""Stream-stream interval joins between alarms (Boolean readings of 'true') and related readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.times import MINUTE_MS, SECOND_MS
from sensorloom.operators.interval import IntervalJoin
from sensorloom.sources import platform
from sensorloom.sources.platform import RECORD_ID
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.streaming.joins import inner_join, left_outer_join

__all__ = ["stream_alarm_interval_join", "stream_alarm_outer_join"]

_ALARM_ID = ("alarm_partition", "alarm_offset")
_CLEAR_ID = ("clear_partition", "clear_offset")
# A stuck device clock causes join skew. Salting spreads its readings over up to this many tasks.
_SALT_BUCKETS = 8


def stream_alarm_interval_join(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    before_ms: int = 2 * MINUTE_MS,
    after_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Join each alarm to its account's measurements in a time interval around the alarm."""
    job = Job(spark, "alarm-context", run)
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "aid", "on_ms"
    )
    alarms = _filter_boolean_readings(metrics, "true").select(
        *RECORD_ID, "aid", "cid", "on_ms"
    )
    measurements = platform.filter_numeric(metrics.filter("data_type = 'Number'"))
    joined = inner_join(
        measurements.select(*RECORD_ID, "aid", "cid", "on_ms", "dvalue"),
        alarms.toDF(*_ALARM_ID, "aid", "alarm_cid", "alarm_ms"),
        IntervalJoin(["aid"], "on_ms", "alarm_ms", -after_ms, before_ms, _SALT_BUCKETS),
    ).selectExpr(
        *_ALARM_ID,
        *RECORD_ID,
        "aid",
        "alarm_cid",
        "cid",
        "alarm_ms - on_ms AS lead_ms",
        "dvalue",
    )
    return job.append(joined, "pairs").read()


def stream_alarm_outer_join(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    within_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Left join each alarm to its component's clear events within the next ``within_ms``.

    An unmatched alarm is emitted with nulls once the watermark passes the end of its join interval.
    """
    job = Job(spark, "alarm-clears", run)
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "cid", "on_ms"
    )
    alarms, clear_events = (
        _filter_boolean_readings(metrics, v).select(*RECORD_ID, "cid", "on_ms")
        for v in ("true", "false")
    )
    joined = left_outer_join(
        job,
        alarms.toDF(*_ALARM_ID, "cid", "alarm_ms"),
        clear_events.toDF(*_CLEAR_ID, "cid", "clear_ms"),
        IntervalJoin(["cid"], "alarm_ms", "clear_ms", 1, within_ms, _SALT_BUCKETS),
    ).selectExpr(
        *_ALARM_ID, *_CLEAR_ID, "cid", "alarm_ms", "clear_ms - alarm_ms AS wait_ms"
    )
    return job.append(joined, "pairs").read()


def _filter_boolean_readings(metrics: DataFrame, value: str) -> DataFrame:
    return metrics.filter(f"data_type = 'Boolean' AND raw_value = '{value}'")
