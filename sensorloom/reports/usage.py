"""Traffic and usage reports per component, account and principal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.times import HOUR_MS, period_start
from sensorloom.operators.rows import prepare_for_skew_join
from sensorloom.operators.series import Series, total
from sensorloom.sources import platform
from sensorloom.sources.platform import COMPONENT_KEY
from sensorloom.workspace import materialize

__all__ = [
    "component_statistics",
    "daily_distinct_activity",
    "usage_cube",
    "principal_visible_usage",
    "busy_hours_subquery",
    "component_traffic_rank",
    "approx_heavy_components",
]

_LOG_DATE = "date(log_time) AS log_date"


def component_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and data types for components with at least two numeric readings."""
    variance_expr = "if(min(dvalue) = max(dvalue), 0D, var_samp(dvalue))"
    return (
        platform.with_dvalue(
            platform.filter_not_null(platform.read(spark, data_dir, "metrics"), "cid")
        )
        .groupBy("cid")
        .agg(
            F.count("*").alias("readings"),
            F.count("dvalue").alias("numeric_readings"),
            F.sum("dvalue").alias("value_sum"),
            F.avg("dvalue").alias("value_avg"),
            F.min("dvalue").alias("value_min"),
            F.max("dvalue").alias("value_max"),
            F.expr(variance_expr).alias("value_variance"),
            F.sqrt(F.expr(variance_expr)).alias("value_stddev"),
            F.sort_array(F.collect_set("data_type")).alias("data_types"),
        )
        .filter("numeric_readings >= 2")
    )


def daily_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of components, values and readings per account and UTC date.

    Nearly all readings are distinct, so they are repartitioned before aggregation to limit memory
    per task, with the partition count scaled to the input size. Including the hour in the
    partition key reduces skew from high-volume components.
    """
    metrics = platform.filter_not_null(platform.read(spark, data_dir, "metrics"), "aid")
    daily_keys = ["aid", "log_date"]
    hour_expr = f"on_ms DIV {HOUR_MS} AS hour"
    # Each task holds a reading twice: once in full, and once split into component and value rows.
    num_partitions = 2 * platform.estimate_task_count(spark, data_dir, "metrics")
    readings = (
        metrics.selectExpr(*COMPONENT_KEY, _LOG_DATE, hour_expr, "on_ms", "raw_value")
        .repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism),
            *daily_keys,
            "cid",
            "hour",
        )
        .groupBy(*daily_keys, "cid", "hour", "on_ms", "raw_value")
        .count()
    )
    unpivoted = readings.selectExpr(
        *daily_keys,
        """stack(2, cid, NULL, count, 1L, NULL, raw_value, 0L, 0L)
           AS (cid, raw_value, records, readings)""",
    )
    return (
        unpivoted.groupBy(*daily_keys, "cid", "raw_value")
        .agg(F.sum("records").alias("records"), F.sum("readings").alias("readings"))
        .groupBy(*daily_keys)
        .agg(
            F.sum("records").alias("records"),
            F.count("cid").alias("component_count"),
            F.count("raw_value").alias("distinct_values"),
            F.sum("readings").alias("distinct_readings"),
        )
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage with all subtotals over account tier, data type and UTC date.

    ``rolled_up`` is the grouping ID bitmask of rolled-up dimensions: tier 4, data type 2, date 1.
    """
    tiers = platform.read(spark, data_dir, "accounts").select("aid", "tier")
    # Pre-aggregate per component and day, because the cube expands each input row into eight.
    per_component = (
        platform.read(spark, data_dir, "metrics")
        .groupBy(*COMPONENT_KEY, "data_type", F.expr(_LOG_DATE))
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(nvl(octet_length(raw_value), 0)) AS bytes"),
        )
    )
    return (
        per_component.join(tiers, "aid", "left")
        .cube("tier", "data_type", "log_date")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("n").alias("records"),
            F.count_distinct("cid").alias("component_count"),
            F.sum("bytes").alias("value_bytes"),
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def principal_visible_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readings per principal across the accounts it has been granted access to.

    Readings are pre-aggregated per account so the join does not fan them out to every principal.
    """
    per_account = (
        platform.filter_not_null(platform.read(spark, data_dir, "metrics"), "aid")
        .groupBy("aid")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("cid").alias("components"),
            F.max("on_ms").alias("newest"),
        )
    )
    return (
        platform.read(spark, data_dir, "account_grants")
        .distinct()
        .join(prepare_for_skew_join(per_account), "aid", "left")
        .groupBy("principal")
        .agg(
            F.count("*").alias("granted_accounts"),
            F.expr("coalesce(sum(readings), 0) AS readings"),
            F.expr("coalesce(sum(components), 0) AS component_count"),
            F.max("newest").alias("newest_on_ms"),
        )
    )


def busy_hours_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a component's reading count exceeds twice its average per active hour."""
    hourly_counts = (
        platform.filter_not_null(
            platform.read(spark, data_dir, "metrics"), "cid", "on_ms"
        )
        .groupBy("cid", period_start("on_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("readings"))
    )
    return spark.sql(
        """SELECT cid, hour_ms, readings,
                  own.readings / own.hours AS usual_readings,
                  readings / (SELECT sum(readings) FROM {hourly}) AS fleet_share
           FROM (SELECT *, (SELECT struct(sum(readings) AS readings, count(*) AS hours)
                            FROM {hourly} AS same WHERE same.cid = this.cid) AS own
                 FROM {hourly} AS this)
           WHERE readings * own.hours > 2 * own.readings""",
        hourly=hourly_counts,
    )


def component_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank components by reading count, within their account and across the fleet.

    Ranks are computed over the distinct reading counts. N readings produce fewer than sqrt(2 N)
    distinct counts, so even the fleet-wide window fits in a single task.
    """
    metrics = platform.filter_not_null(
        platform.read(spark, data_dir, "metrics"), *COMPONENT_KEY
    )
    traffic = materialize(
        metrics.groupBy(*COMPONENT_KEY).agg(F.count("*").alias("readings")), "traffic"
    )

    def compute_ranks(scope: str, *keys: str) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(F.desc("readings"))
        higher_ranked_count = F.sum("count").over(rank_window) - F.col("count")
        histogram = traffic.groupBy(*keys, "readings").count()
        return histogram.select(
            *keys,
            "readings",
            (higher_ranked_count + 1).alias(f"{scope}_rank"),
            F.dense_rank().over(rank_window).cast("long").alias(f"{scope}_dense_rank"),
        )

    account_series = Series.of(
        traffic.withColumn("quiet", -F.col("readings")), ["aid"], ["quiet", "cid"]
    )
    return (
        account_series.running(account_row_no=total(F.lit(1)))
        .rows.join(compute_ranks("account", "aid"), ["aid", "readings"])
        .join(compute_ranks("fleet"), "readings")
        .select(
            *COMPONENT_KEY,
            "readings",
            "account_rank",
            "account_dense_rank",
            "account_row_no",
            "fleet_rank",
        )
    )


def approx_heavy_components(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: components that send more than ``share`` of all readings.

    Partial aggregation before the shuffle is cheap enough that the counts are computed exactly.
    """
    metrics = platform.filter_not_null(platform.read(spark, data_dir, "metrics"), "cid")
    counts = metrics.groupBy("cid").agg(F.count("*").alias("estimated_readings"))
    counts_with_total = counts.withColumn(
        "total_readings", counts.select(F.sum("estimated_readings")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_readings") > share * F.col("total_readings")
    )
