"""Reports with one row per reading: casts, quality flags, calendar fields and numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.numbers import parse_boolean, parse_decimal, parse_integer
from sensorloom.functions.times import (
    DAY_MS,
    MINUTE_MS,
    valid_epoch_ms,
    epoch_micros,
    epoch_ms,
    local_time,
)
from sensorloom.operators.rows import with_non_null_column
from sensorloom.sources import platform
from sensorloom.sources.platform import DEFAULT_TIME_ZONE, RECORD_ID

__all__ = [
    "suspect_reading_filter",
    "typed_value_cast",
    "reading_quality_flags",
    "calendar_and_intervals",
    "reading_math_features",
]


def suspect_reading_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with an out-of-range number, a fault or jam state, or a missing value."""
    metrics = platform.filter_not_null(platform.read(spark, data_dir, "metrics"), "cid")
    suspect_readings = platform.with_dvalue(metrics).filter(
        """data_type IN ('Number', 'float') AND dvalue NOT BETWEEN -50 AND 10000
           OR data_type = 'String' AND (raw_value LIKE 'fault%' OR raw_value LIKE '%jam%')
           OR raw_value IS NULL AND data_type != 'ByteArray'"""
    )
    return suspect_readings.select(*RECORD_ID, "cid", "data_type", "raw_value")


def typed_value_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each value as a double, decimal, integer and boolean, with null where parsing fails."""
    return platform.with_dvalue(platform.read(spark, data_dir, "metrics")).select(
        *RECORD_ID,
        "dvalue",
        parse_decimal("raw_value", "dvalue").alias("decimal_value"),
        parse_integer("trim(raw_value)").alias("long_value"),
        parse_boolean("raw_value").alias("bool_value"),
    )


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each reading's most severe quality issue, and fill in missing timestamps and types."""
    return platform.with_dvalue(platform.read(spark, data_dir, "metrics")).selectExpr(
        *RECORD_ID,
        """CASE WHEN nvl(aid, '') = '' OR nvl(cid, '') = '' THEN 'no_id'
                WHEN nvl(on_ms, 0) = 0 THEN 'no_time'
                WHEN nvl(raw_value, '') = '' THEN 'no_value'
                WHEN data_type = 'Number' AND dvalue IS NULL THEN 'not_numeric'
                WHEN on_ms > systemon_ms THEN 'clock_ahead'
                WHEN systemon_ms > try_add(on_ms, 5000) THEN 'delayed'
                ELSE 'good' END AS quality""",
        f"coalesce(nullif(on_ms, 0), systemon_ms, {epoch_ms.sql('log_time')}) AS best_time_ms",
        "coalesce(nullif(data_type, ''), 'unknown') AS type_label",
    )


def calendar_and_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields from each reading's local event time, plus its delay to the broker.

    Interval arithmetic uses wall-clock time. ``wait_seconds`` is elapsed time, truncated toward
    zero.
    """
    metrics = platform.read(spark, data_dir, "metrics")
    delay_micros = (
        f"{epoch_micros.sql('log_time')} - 1000 * {valid_epoch_ms.sql('on_ms')}"
    )
    return with_non_null_column(
        metrics, "ts", local_time("on_ms", DEFAULT_TIME_ZONE)
    ).selectExpr(
        *RECORD_ID,
        "ts",
        "ts - INTERVAL 5 SECONDS AS ts_minus_5s",
        "ts + INTERVAL 1 MONTH AS month_later",
        "CAST(date(ts) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(ts)) AS hour_start",
        "weekofyear(ts) AS iso_week",
        "weekday(ts) + 1 AS iso_weekday",
        # Avoid date_format: it uses the session time zone, where this local time may not exist.
        "left(string(ts), 19) || '.' || lpad(string(pmod(on_ms, 1000)), 3, '0') AS ts_text",
        f"({delay_micros}) DIV 1000000 AS wait_seconds",
    )


def reading_math_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rounding, square root, reciprocal, decibel and cyclical UTC time-of-day features."""
    readings = platform.to_time_series(platform.read(spark, data_dir, "metrics"))
    angle = f"2 * pi() * (pmod(on_ms, {DAY_MS}) DIV {MINUTE_MS} + 0.5D) / 1440"
    # floor returns a 64-bit integer and round converts to decimal; rint works for any double.
    return readings.withColumn("nearest", F.rint("dvalue")).selectExpr(
        *RECORD_ID,
        "abs(dvalue) AS magnitude",
        "if(nearest > dvalue, nearest - 1, nearest) AS floored",
        "if(abs(dvalue - nearest) = 0.5D, dvalue + 0.5D * sign(dvalue), nearest) + 0D AS rounded",
        "if(dvalue >= 0, sqrt(dvalue), NULL) AS square_root",
        "try_divide(1, dvalue) AS reciprocal",
        "20 * log10(abs(dvalue)) AS level_db",
        f"sin({angle}) AS day_sin",
        f"cos({angle}) AS day_cos",
    )
