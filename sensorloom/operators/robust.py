"""Exact per-key statistics that are robust to outliers.

They operate on a histogram with one row per ``key`` and distinct ``value``, and its count in
``weight``. Sensors report few distinct values, so the histogram is usually far smaller than the raw
readings, but nothing here depends on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql_function import SqlFunction
from sensorloom.operators.rows import with_column_computed_once, union_all
from sensorloom.operators.series import Series, total
from sensorloom.workspace import materialize

# Keys with at most this many distinct values are collected into one array for sigma clipping.
SMALL_HISTOGRAM_THRESHOLD = 20_000

_TOLERANCE = 1e-9
_BINS_TYPE = "ARRAY<STRUCT<value: DOUBLE, weight: BIGINT>>"

# Count, mean and sum of squared deviations of an array of bins, using West's weighted update.
_moments = SqlFunction(
    {"bins": _BINS_TYPE},
    "STRUCT<n: BIGINT, mean: DOUBLE, squares: DOUBLE>",
    """aggregate(:bins, named_struct('n', 0L, 'mean', 0D, 'squares', 0D), (m, b) -> named_struct(
           'n', m.n + b.weight,
           'mean', m.mean + (b.value - m.mean) * (b.weight / (m.n + b.weight)),
           'squares', m.squares
               + m.n / (m.n + b.weight) * b.weight * (b.value - m.mean) * (b.value - m.mean)))""",
)


def histogram(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Count rows per key and value, and materialize the counts for reuse in later passes."""
    grouped = df.groupBy(F.col(key_col).alias("key"), F.col(value_col).alias("value"))
    return materialize(grouped.agg(F.count("*").alias("weight")), "histogram")


def lower_median(bins: DataFrame, measure_col: str = "value") -> DataFrame:
    """Return each key's lower median bin by ``measure_col``, with ``median`` and ``total_weight``."""
    weight_sum = total(F.col("weight"))
    order = list(dict.fromkeys([measure_col, "value"]))
    return (
        Series.of(bins, ["key"], order)
        .running(so_far=weight_sum)
        .overall(total_weight=weight_sum)
        .rows.filter(
            "2 * so_far >= total_weight AND 2 * (so_far - weight) < total_weight"
        )
        .withColumn("median", F.col(measure_col))
        .drop("so_far")
    )


def sigma_clip(
    bins: DataFrame,
    sigmas: float,
    max_passes: int,
    small: int = SMALL_HISTOGRAM_THRESHOLD,
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` sample standard deviations from the mean.

    Stops on convergence or after ``max_passes``. For each ``key`` with at least two values, returns
    the number of ``passes`` that removed outliers, the ``kept`` and ``removed`` counts, and the
    ``mean`` and ``stddev`` of the remaining values. Histograms with at most ``small`` bins are
    clipped in one step. Larger ones need a distributed aggregation per pass.
    """
    sizes = bins.groupBy("key").agg(
        F.count("*").alias("bins"), F.sum("weight").alias("all")
    )
    sizes = materialize(sizes.filter("`all` >= 2"), "histogram-sizes")
    large_keys = sizes.filter(F.col("bins") > small)
    results = []
    if not large_keys.isEmpty():
        results.append(
            _clip_iteratively(
                bins.join(large_keys, "key", "left_semi"), sigmas, max_passes
            )
        )
        bins = bins.join(large_keys, "key", "left_anti")
    clipped = union_all([*results, _clip_in_array(bins, sigmas, max_passes)])
    return clipped.join(sizes, "key").selectExpr(
        "key", "passes", "kept", "`all` - kept AS removed", "mean", "stddev"
    )


def _clip_in_array(bins: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    stddev_sql = "sqrt(try_divide(m.squares, m.n - 1))"
    inliers_sql = f"""transform(array({_moments.sql("state.bins")}), m -> filter(
        state.bins, b -> abs(b.value - m.mean) <= {sigmas}D * {stddev_sql} + {_TOLERANCE}D))"""
    clip_sql = f"""aggregate(
        sequence(1, {max_passes}),
        named_struct('bins', bins, 'passes', 0),
        (state, pass) -> if(state.passes < pass - 1, state, transform({inliers_sql}, rest ->
            named_struct('bins', rest,
                         'passes', state.passes + int(size(rest) < size(state.bins))))[0]))"""
    bin_arrays = bins.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("bins")
    )
    clipped = with_column_computed_once(bin_arrays, "clipped", F.expr(clip_sql))
    return with_column_computed_once(clipped, "m", _moments("clipped.bins")).selectExpr(
        "key", "clipped.passes", "m.n AS kept", "m.mean", f"{stddev_sql} AS stddev"
    )


def _clip_iteratively(bins: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    results = []
    for passes in range(max_passes + 1):
        bins = materialize(bins, "clipping")
        means = bins.groupBy("key").agg(
            F.expr("sum(weight) AS kept"),
            F.expr(
                "if(count(*) = 1, min(value), sum(value * weight) / sum(weight)) AS mean"
            ),
        )
        # Grouping by a struct forces a new shuffle, so AQE can split the preceding join if skewed.
        stats = (
            bins.join(materialize(means, "clipping"), "key")
            .groupBy(F.struct("key", "kept", "mean").alias("centre"))
            .agg(
                F.expr("sum(weight * pow(value - mean, 2)) AS squares"),
                F.expr("max(abs(value - mean)) AS furthest"),
            )
            .selectExpr(
                "centre.*",
                "furthest",
                "sqrt(try_divide(squares, centre.kept - 1)) stddev",
            )
            .withColumn("allowed", sigmas * F.col("stddev") + _TOLERANCE)
            .withColumn("passes", F.lit(passes))
            .withColumn(
                "goes_on",
                F.expr(f"(furthest > allowed AND passes < {max_passes}) IS TRUE"),
            )
        )
        stats = materialize(stats, "clipping")
        results.append(stats.filter("NOT goes_on"))
        if stats.filter("goes_on").isEmpty():
            break
        bins = (
            bins.join(stats.filter("goes_on"), "key")
            .filter("abs(value - mean) <= allowed")
            .select("key", "value", "weight")
        )
    return union_all(results).select("key", "passes", "kept", "mean", "stddev")
