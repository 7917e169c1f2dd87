"""Reports on ingestion delay and late-arriving readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.times import HOUR_MS, MINUTE_MS
from sensorloom.operators.series import Series, greatest
from sensorloom.sources import platform
from sensorloom.sources.platform import RECORD_ID
from sensorloom.streaming.event_time import WATERMARK_DELAY_MS

__all__ = [
    "slowest_readings_page",
    "approx_delay_quantiles",
    "watermark_lateness_audit",
]

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def slowest_readings_page(
    spark: SparkSession, data_dir: str, skip: int = 100, size: int = 1000
) -> DataFrame:
    """Return one page of readings, ranked by descending device-to-platform delay."""
    sort_cols = [F.desc("delay_ms"), *RECORD_ID]
    slowest = _read_delays(spark, data_dir).orderBy(*sort_cols).limit(skip + size)
    # Each task computes a local top-N, so only skip + size rows reach the single-partition window.
    row_no = F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
    ranked = slowest.select(row_no.alias("row_no"), *RECORD_ID, "cid", "delay_ms")
    return ranked.filter(F.col("row_no") > skip)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 delay per UTC date using quantile sketches."""
    return (
        _read_delays(spark, data_dir)
        .groupBy(F.expr("date(log_time) AS log_date"))
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "log_date", "readings", "p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"
        )
    )


def watermark_lateness_audit(
    spark: SparkSession,
    data_dir: str,
    delays_ms: Sequence[int] = (WATERMARK_DELAY_MS, MINUTE_MS, HOUR_MS),
) -> DataFrame:
    """Count the late readings per log partition for each candidate watermark delay.

    A reading's lag is how far its event time is behind the maximum seen so far in its partition.
    """
    metrics = platform.filter_not_null(
        platform.read(spark, data_dir, "metrics"), "on_ms"
    )
    log_series = Series.of(
        metrics.select(*RECORD_ID, "on_ms"), ["log_partition"], ["log_offset"]
    )
    late_counts = ", ".join(
        f"{ms}L, count_if(newest > try_add(on_ms, {ms}))" for ms in delays_ms
    )
    return (
        log_series.running(newest=greatest(F.col("on_ms")))
        .rows.groupBy("log_partition")
        .agg(
            F.count("*").alias("readings"),
            F.expr(f"map({late_counts}) AS late"),
            F.expr("max(try_subtract(newest, on_ms)) AS max_lag_ms"),
        )
        .selectExpr("*", "explode(late) AS (allowed_ms, late_readings)")
        .select(
            "log_partition", "allowed_ms", "readings", "late_readings", "max_lag_ms"
        )
    )


def _read_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = platform.read(spark, data_dir, "metrics")
    delays = metrics.withColumn("delay_ms", F.try_subtract("systemon_ms", "on_ms"))
    return platform.filter_not_null(delays, "delay_ms")
