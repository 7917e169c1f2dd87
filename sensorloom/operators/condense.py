"""Pre-aggregation of a time series for computing its time-weighted mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.series import SLICE, Series


def downsample(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Downsample each key's series, preserving its time range and time-weighted mean.

    The first column of ``order`` is the time. Each slice of the series is reduced to two points:
    its first timestamp with the slice's weighted mean, and its last row. Each point has a
    ``point_no``, which breaks timestamp ties, and the number of ``readings`` it represents.
    """
    time_col = order[0]
    series = Series.of(df, keys, order)
    slice_stats = (
        series.sliced.withColumn(
            "held", F.lead(time_col).over(series.window()) - F.col(time_col)
        )
        .groupBy(*series.slice_key)
        .agg(
            F.count("*").alias("readings"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            F.expr(f"nvl(try_divide(sum({value_col} * held), sum(held)), 0) AS mean"),
            F.expr(f"max({value_col}) FILTER (WHERE held IS NULL) AS last_value"),
        )
    )
    return slice_stats.selectExpr(
        *keys,
        f"""stack(2, 2 * {SLICE}, first_time, mean, readings,
                     2 * {SLICE} + 1, last_time, last_value, 0L)
            AS (point_no, {time_col}, {value_col}, readings)""",
    )
