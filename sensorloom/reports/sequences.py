"""Reports that depend on the order of each component's readings.

Readings are ordered by event time, then by arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.times import HOUR_MS, MINUTE_MS, local_time
from sensorloom.operators.frames import with_rolling_statistics
from sensorloom.operators.keyed import first_per_key, last_per_key, top_n_per_key
from sensorloom.operators.rows import with_non_null_column
from sensorloom.operators.runs import match_sequence, number_runs
from sensorloom.operators.series import Series, earliest, latest
from sensorloom.operators.smoothing import with_exponential_smoothing
from sensorloom.sources import platform
from sensorloom.sources.platform import (
    COMPONENT_KEY,
    EVENT_ORDER,
    DEFAULT_TIME_ZONE,
    RECORD_ID,
)
from sensorloom.workspace import materialize

__all__ = [
    "first_reading_per_day",
    "top_readings_per_component",
    "reading_deltas",
    "moving_aggregates",
    "exponential_smoothing",
    "rising_sequence_detect",
    "resample_forward_fill",
    "counter_consumption",
    "machine_state_episodes",
]


def first_reading_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading per component and local date, regardless of its value."""
    metrics = platform.filter_not_null(
        platform.read(spark, data_dir, "metrics"), *COMPONENT_KEY, "on_ms"
    )
    readings = _with_local_date(
        metrics.select(*COMPONENT_KEY, *EVENT_ORDER, "raw_value")
    )
    first_readings = first_per_key(
        readings, [*COMPONENT_KEY, "local_date"], EVENT_ORDER
    )
    return first_readings.select(
        *COMPONENT_KEY, "local_date", "on_ms", "raw_value", *RECORD_ID
    )


def top_readings_per_component(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` highest readings per component, breaking ties by earliest reading."""
    top_readings = top_n_per_key(
        _read_time_series(spark, data_dir),
        ["cid"],
        [F.desc("dvalue"), *EVENT_ORDER],
        top_n,
    )
    return top_readings.select("cid", "place", "dvalue", "on_ms", *RECORD_ID)


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with its component's previous, next, first and last values."""
    series = Series.of(
        _read_time_series(spark, data_dir),
        ["cid"],
        EVENT_ORDER,
        lambda window: {
            "previous_value": F.lag("dvalue").over(window),
            "next_value": F.lead("dvalue").over(window),
            "gap_ms": F.try_subtract("on_ms", F.lag("on_ms").over(window)),
        },
    ).overall(
        opening_value=earliest(F.col("dvalue")), closing_value=latest(F.col("dvalue"))
    )
    return series.rows.selectExpr(
        *RECORD_ID,
        "cid",
        "dvalue",
        "previous_value",
        "next_value",
        "gap_ms",
        "try_divide((dvalue - previous_value) * 1000, gap_ms) AS rate_per_second",
        "opening_value",
        "closing_value",
    )


def moving_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-row moving average and a rolling one-hour count, mean and max per reading."""
    series = Series.of(
        _read_time_series(spark, data_dir),
        ["cid"],
        EVENT_ORDER,
        lambda window: {"last10_avg": F.avg("dvalue").over(window.rowsBetween(-9, 0))},
        reach=9,
    )
    moving_averages = materialize(series.rows.drop("log_time"), "last-ten")
    rolling_stats = with_rolling_statistics(
        moving_averages, ["cid"], "on_ms", RECORD_ID, "dvalue", HOUR_MS
    )
    return rolling_stats.selectExpr(
        *RECORD_ID,
        "cid",
        "last10_avg",
        "span_count AS hour_count",
        "span_sum / span_count AS hour_avg",
        "span_max AS hour_max",
    )


def exponential_smoothing(
    spark: SparkSession, data_dir: str, alpha: float = 0.2
) -> DataFrame:
    """Smooth each component's readings. Time gaps do not change ``alpha`` or reset the smoothing."""
    smoothed = with_exponential_smoothing(
        _read_time_series(spark, data_dir), ["cid"], EVENT_ORDER, "dvalue", alpha
    )
    return smoothed.select(*RECORD_ID, "cid", "dvalue", "smoothed")


def rising_sequence_detect(
    spark: SparkSession, data_dir: str, length: int = 4, within_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find ``length`` consecutive, strictly increasing readings per component within ``within_ms``."""

    def is_increasing(row: Column, previous: Column | None) -> Column:
        return F.lit(True) if previous is None else row["dvalue"] > previous["dvalue"]

    readings = _read_time_series(spark, data_dir)
    return match_sequence(
        readings, ["cid"], EVENT_ORDER, [is_increasing] * length, within_ms
    ).selectExpr(
        "first_row.log_partition",
        "first_row.log_offset",
        "cid",
        "first_row.on_ms AS start_ms",
        "last_row.on_ms AS end_ms",
        "first_row.dvalue AS start_value",
        "last_row.dvalue AS end_value",
    )


def resample_forward_fill(
    spark: SparkSession,
    data_dir: str,
    step_ms: int = 15 * MINUTE_MS,
    stale_ms: int = HOUR_MS,
) -> DataFrame:
    """Resample readings to a regular grid, forward-filling each value until it is ``stale_ms`` old.

    Only the last reading at or before each grid timestamp is needed, so each component is first
    reduced to one row per interval, regardless of its volume.
    """
    next_grid_ms = F.expr(f"try_add(on_ms, pmod(-(on_ms % {step_ms}), {step_ms}))")
    aligned_readings = with_non_null_column(
        _read_time_series(spark, data_dir), "from_ms", next_grid_ms
    )
    replaced_at = F.lead("from_ms").over(Window.partitionBy("cid").orderBy("from_ms"))
    valid_until = F.least(F.try_add("on_ms", F.lit(stale_ms)), replaced_at) - 1
    return (
        last_per_key(aligned_readings, ["cid", "from_ms"], EVENT_ORDER)
        .withColumn("until_ms", valid_until)
        .filter("from_ms <= until_ms")
        .withColumn(
            "grid_ms", F.expr(f"explode(sequence(from_ms, until_ms, {step_ms}L))")
        )
        .selectExpr("cid", "grid_ms", "dvalue", "grid_ms - on_ms AS age_ms")
    )


def counter_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption per local date from energy counters. A decrease counts as a reset to 0."""
    meters = (
        platform.read(spark, data_dir, "components")
        .filter("kind = 'energy'")
        .select("cid")
    )
    metrics = platform.read(spark, data_dir, "metrics").join(meters, "cid", "left_semi")
    counters = _with_local_date(platform.to_time_series(metrics).filter("dvalue >= 0"))
    lagged_series = Series.of(
        counters, ["cid"], EVENT_ORDER, lambda w: {"before": F.lag("dvalue").over(w)}
    )
    return (
        platform.filter_not_null(lagged_series.rows, "before")
        .groupBy("cid", "local_date")
        .agg(
            F.count("*").alias("step_count"),
            F.expr("count_if(dvalue < before) AS resets"),
            F.expr("sum(if(dvalue < before, dvalue, dvalue - before)) AS consumed"),
        )
    )


def machine_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive identical machine states into episodes, each ending when the next starts."""
    metrics = platform.read(spark, data_dir, "metrics").filter("data_type = 'String'")
    states = platform.filter_not_null(metrics, "cid", "on_ms", "raw_value").selectExpr(
        "cid", *EVENT_ORDER, "raw_value AS machine_state"
    )
    duration_expr = "if(count(next_on_ms) = count(*), try_subtract(max(next_on_ms), min(on_ms)), NULL)"
    return (
        number_runs(states, ["cid"], EVENT_ORDER, "machine_state", following=["on_ms"])
        .groupBy("cid", F.col("run_no").alias("episode_no"), "machine_state")
        .agg(
            F.count("*").alias("readings"),
            F.min("on_ms").alias("start_ms"),
            F.expr(duration_expr).alias("duration_ms"),
        )
    )


def _read_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform.to_time_series(platform.read(spark, data_dir, "metrics"))


def _with_local_date(readings: DataFrame) -> DataFrame:
    return with_non_null_column(
        readings, "local_date", local_time("on_ms", DEFAULT_TIME_ZONE).cast("date")
    )
