"""Cluster components by their normalized daily profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.times import DAY_MS
from sensorloom.operators.rows import cached
from sensorloom.sources import platform
from sensorloom.workspace import materialize, generate_unique_path, store

__all__ = ["daily_shape_clusters"]

# The four six-hour periods of the UTC day.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

_FLATNESS_TOLERANCE = 1e-6
_SEED = 7
_SHAPES_PER_TASK = 100_000


def daily_shapes(metrics: DataFrame) -> DataFrame:
    """Return each component's mean per day part, min-max scaled to the range [1, 2].

    Components with a missing day part or a constant profile are excluded.
    """
    part_index = f"pmod(on_ms, {DAY_MS}) DIV {DAY_MS // len(DAY_PARTS)}"
    means = (
        F.expr(f"avg(dvalue) FILTER (WHERE {part_index} = {n}) AS {p}")
        for n, p in enumerate(DAY_PARTS)
    )
    return (
        platform.filter_not_null(
            platform.to_time_series(metrics).groupBy("cid").agg(*means), *DAY_PARTS
        )
        .withColumns({"low": F.least(*DAY_PARTS), "high": F.greatest(*DAY_PARTS)})
        .filter(f"high - low > {_FLATNESS_TOLERANCE} AND high - low < double('inf')")
        .selectExpr(
            "cid", *(f"1 + try_divide({p} - low, high - low) AS {p}" for p in DAY_PARTS)
        )
    )


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster the daily profiles with k-means and write the cluster ``centres`` to ``folder``.

    Results are reproducible: training uses deduplicated, count-weighted profiles in a fixed order,
    and cluster IDs follow the sort order of the centres.
    """
    profiles = materialize(
        daily_shapes(platform.read(spark, data_dir, "metrics")), "daily-shapes"
    )
    # Round away floating-point noise, which depends on the summation order of each mean.
    point = F.array(*(F.round(day_part, 9) for day_part in DAY_PARTS))
    partitions = 1 + profiles.count() // _SHAPES_PER_TASK
    weighted = profiles.groupBy(point.alias("point")).count()
    with cached(
        weighted.repartition(partitions, "point").sortWithinPartitions("point")
    ) as points:
        centres = F.lit(_fit_cluster_centres(points, clusters)).cast(
            "array<array<double>>"
        )

    folder = folder or generate_unique_path(spark, "daily-shapes")
    centres_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(centres).alias("cluster", "centre")
    )
    store(centres_df, f"{folder}/centres")

    def squared_distance(centre: Column) -> Column:
        return sum((point[n] - centre[n]) ** 2 for n in range(len(DAY_PARTS)))

    distances_df = profiles.withColumn(
        "distances", F.transform(centres, squared_distance)
    )
    nearest_cluster = (
        "int(array_position(distances, array_min(distances)) - 1) AS cluster"
    )
    return distances_df.selectExpr("cid", *DAY_PARTS, nearest_cluster)


def _fit_cluster_centres(points: DataFrame, num_clusters: int) -> list[list[float]]:
    sample_points = [row.point for row in points.take(num_clusters + 1)]
    if len(sample_points) <= num_clusters:
        return sorted(sample_points)
    k_means = KMeans(
        k=num_clusters, weightCol="count", seed=_SEED, maxIter=100, tol=1e-3
    )
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    return sorted(centre.round(9).tolist() for centre in model.clusterCenters())
