"""Drift, correlation and forecasts. All are least-squares fits built from mergeable moments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.numbers import finite_or_null
from sensorloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    valid_epoch_ms,
    epoch_micros,
    period_start,
)
from sensorloom.operators.rows import prepare_for_skew_join
from sensorloom.sources import platform
from sensorloom.workspace import materialize

__all__ = ["drift_trend_fit", "sensor_pair_correlation", "hourly_forecast"]

# Slopes, correlations and ranges below this threshold are treated as floating-point noise.
EPSILON = 1e-9

# 2024-10-30, at midnight UTC.
FORECAST_FROM_MS = 1_730_246_400_000

# Forecast regressors: a linear trend and one Fourier pair for daily seasonality.
_DAILY_PHASE = f"2 * pi() * pmod(hour_ms, {DAY_MS}) / {DAY_MS}"
_REGRESSION_TERMS = ("days", f"sin({_DAILY_PHASE})", f"cos({_DAILY_PHASE})")
_RIDGE_PENALTY = 1e-3


def hourly_means(metrics: DataFrame) -> DataFrame:
    """Return the ``mean`` reading, with one row per component and UTC hour."""
    grouped = platform.to_time_series(metrics).groupBy(
        "cid", period_start("on_ms", HOUR_MS).alias("hour_ms")
    )
    return grouped.agg(F.avg("dvalue").alias("mean"))


def drift_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each component whose readings span at least one day.

    Readings whose event time is more than a week from the broker timestamp are excluded.
    """
    clock_skew = (
        f"abs({epoch_micros.sql('log_time')} - 1000 * {valid_epoch_ms.sql('on_ms')})"
    )
    fits = (
        platform.to_time_series(platform.read(spark, data_dir, "metrics"))
        .filter(f"{clock_skew} <= {7 * DAY_MS * 1000}")
        .groupBy("cid")
        .agg(
            F.count("*").alias("readings"),
            F.expr("max(on_ms) - min(on_ms) AS span_ms"),
            F.expr("regr_slope(dvalue, on_ms) AS slope"),
            F.expr("avg(dvalue) AS mean"),
            F.expr("max(on_ms) - avg(on_ms) AS past_middle_ms"),
        )
    )
    return fits.filter(f"span_ms >= {DAY_MS}").select(
        "cid",
        "readings",
        _zero_if_negligible(F.col("slope") * DAY_MS).alias("slope_per_day"),
        F.expr("mean + slope * past_middle_ms AS fitted_last"),
    )


def sensor_pair_correlation(
    spark: SparkSession, data_dir: str, min_hours: int = 12, tile_size: int = 256
) -> DataFrame:
    """Correlate hourly means of sensors on the same machine with at least ``min_hours`` in common.

    Sensors are self-joined on machine and hour. A machine with more than ``tile_size`` sensors is
    hashed into tiles, and the tile pair is part of the join key, so the work per task doesn't grow
    with the machine's sensor count.
    """
    sensors = platform.filter_not_null(
        platform.read(spark, data_dir, "components"), "entity_id"
    )
    tile_counts = sensors.groupBy("entity_id").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    means = materialize(
        hourly_means(platform.read(spark, data_dir, "metrics"))
        .withColumn("hours", F.count("*").over(Window.partitionBy("cid")))
        .filter(F.col("hours") >= min_hours)
        .join(sensors.join(prepare_for_skew_join(tile_counts), "entity_id"), "cid")
        .selectExpr(
            "entity_id",
            "hour_ms",
            "cid",
            "mean",
            "tiles",
            "pmod(hash(cid), tiles) AS tile",
        ),
        "hourly-means",
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return means.selectExpr(
            "entity_id",
            "hour_ms",
            f"cid AS cid_{side}",
            f"mean AS {side}",
            f"tile AS tile_{side}",
            f"explode(sequence(0, tiles - 1)) AS tile_{other_side}",
        )

    both_vary = F.expr(f"least(max(a) - min(a), max(b) - min(b)) >= {EPSILON}")
    pearson = F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["entity_id", "hour_ms", "tile_a", "tile_b"])
        .filter("cid_a < cid_b")
        .groupBy("cid_a", "cid_b", "entity_id")
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(both_vary, _zero_if_negligible(pearson)).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    from_ms: int = FORECAST_FROM_MS,
    min_hours: int = 48,
) -> DataFrame:
    """Forecast each component's hourly means for 24 hours from ``from_ms``, using earlier data.

    The model has a level, a linear trend and daily seasonality. Hours that are IQR outliers in
    value or time, caused by spikes and clock errors, are excluded from the fit.
    """
    days = F.expr(f"(double(hour_ms) - {from_ms}) / {DAY_MS}")
    is_inlier = _within_iqr_bounds("mean", "mean_q") & _within_iqr_bounds(
        "days", "days_q"
    )
    component_window = Window.partitionBy("cid")
    history = (
        hourly_means(
            platform.read(spark, data_dir, "metrics").filter(f"on_ms < {from_ms}")
        )
        .withColumn("days", days)
        .withColumns(
            {
                "history_hours": F.count("*").over(component_window),
                "mean_q": F.percentile("mean", [0.25, 0.75]).over(component_window),
                "days_q": F.percentile("days", [0.25, 0.75]).over(component_window),
            }
        )
        .filter(F.col("history_hours") >= min_hours)
        .withColumns(
            {n: F.when(is_inlier, F.col(n)) for n in ("hour_ms", "days", "mean")}
        )
    )
    fits = _fit_least_squares(
        history, ["cid", "history_hours"], _REGRESSION_TERMS, "mean"
    )
    effects = (
        f"w{i} * ({term} - centre{i})" for i, term in enumerate(_REGRESSION_TERMS)
    )
    prediction = " + ".join(["level", *effects])
    forecast_hours = F.expr(
        f"explode(sequence({from_ms}L, {from_ms + DAY_MS - 1}L, {HOUR_MS}L))"
    )
    return (
        fits.withColumn("hour_ms", forecast_hours)
        .withColumn("days", days)
        .selectExpr(
            "cid",
            "hour_ms",
            "history_hours",
            f"coalesce({finite_or_null.sql(prediction)}, {finite_or_null.sql('level')}, 0D) AS forecast",
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def _within_iqr_bounds(value_col: str, quartiles_col: str) -> Column:
    q1 = F.col(quartiles_col)[0]
    q3 = F.col(quartiles_col)[1]
    return F.col(value_col).between(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))


def _fit_least_squares(
    df: DataFrame, keys: Sequence[str], terms: Sequence[str], target: str
) -> DataFrame:
    """Fit ``level + sum(w<i> * (term - centre<i>))`` with three terms per key, by Cramer's rule.

    A small ridge penalty keeps the system non-singular when a term is constant.
    """
    moments = df.groupBy(*keys).agg(
        F.avg(target).alias("level"),
        *(F.expr(f"avg({term}) AS centre{i}") for i, term in enumerate(terms)),
        *(
            F.expr(f"covar_pop({term}, {target}) AS b{i}")
            for i, term in enumerate(terms)
        ),
        *(
            F.expr(
                f"covar_pop({terms[i]}, {terms[j]}) + {_RIDGE_PENALTY * (i == j)}D AS a{i}{j}"
            )
            for i, j in combinations_with_replacement(range(3), 2)
        ),
    )

    def determinant(replaced_col: int | None) -> str:
        (a, b, c), (d, e, f), (g, h, k) = (
            [
                f"b{i}" if j == replaced_col else f"a{min(i, j)}{max(i, j)}"
                for j in range(3)
            ]
            for i in range(3)
        )
        return f"{a}*({e}*{k} - {f}*{h}) - {b}*({d}*{k} - {f}*{g}) + {c}*({d}*{h} - {e}*{g})"

    weights = (
        f"try_divide({determinant(i)}, {determinant(None)}) AS w{i}" for i in range(3)
    )
    return moments.selectExpr("*", *weights)
