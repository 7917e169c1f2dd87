"""Materialised per-period aggregates, updated incrementally as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.declarations import get_platform_table
from sensorloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    millis_to_timestamp_ntz,
    local_ms,
    period_start,
)
from sensorloom.operators.rows import cached, with_non_null_column
from sensorloom.sources import platform
from sensorloom.sources.platform import COMPONENT_KEY, DEFAULT_TIME_ZONE
from sensorloom.sources.stored import KeyedTable
from sensorloom.sources.topics import stream_table
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.workspace import generate_unique_path, store

__all__ = [
    "metrics_aggregator_job",
    "rollup_backfill_merge",
    "approx_distinct_rollup",
    "stream_approx_active_components",
]

GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
BACKFILL_FROM = "2024-10-28 00:00:00"

# An HLL sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

_MAX_PRUNING_PERIODS = 5000


class HourlyRollup:
    """Count, sum, min and max per component and hour, merged incrementally from each load."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """cid STRING, hour_ms BIGINT, readings BIGINT, value_sum DOUBLE, value_min DOUBLE,
            value_max DOUBLE, first_load STRING, last_load STRING"""
        self.table = KeyedTable(spark, path, schema, ["cid", "hour_ms"])

    def merge(self, metrics: DataFrame, load_id: str) -> None:
        """Merge a load, reading and writing only the affected hours. Idempotent per ``load_id``."""
        if load_id in self.table.tokens():
            return
        hourly = (
            platform.to_time_series(metrics)
            .groupBy("cid", period_start("on_ms", HOUR_MS).alias("hour_ms"))
            .agg(
                F.count("*"),
                F.sum("dvalue"),
                F.min("dvalue"),
                F.max("dvalue"),
                F.lit(load_id),
            )
            .toDF(
                "cid", "hour_ms", "new_count", "new_sum", "new_min", "new_max", "load"
            )
        )
        with cached(hourly) as updates:
            existing = _read_affected_periods(self.table, updates, "hour_ms")
            merged = updates.join(existing, self.table.keys, "left").selectExpr(
                *self.table.keys,
                "new_count + coalesce(readings, 0) AS readings",
                "new_sum + coalesce(value_sum, 0) AS value_sum",
                "least(new_min, value_min) AS value_min",
                "greatest(new_max, value_max) AS value_max",
                "coalesce(first_load, load) AS first_load",
                "load AS last_load",
            )
            self.table.commit(merged.sortWithinPartitions("hour_ms"), load_id)


def _read_affected_periods(
    table: KeyedTable, updates: DataFrame, period_col: str
) -> DataFrame:
    """Read the table, filtered to the periods in ``updates`` where possible.

    Files are sorted by period, so the filter enables data skipping.
    """
    existing = table.read()
    if not table.tokens():
        return existing
    periods = [
        start
        for (start,) in updates.select(period_col)
        .distinct()
        .take(_MAX_PRUNING_PERIODS + 1)
    ]
    if not 0 < len(periods) <= _MAX_PRUNING_PERIODS or None in periods:
        return existing
    return existing.filter(f"{period_col} IN ({', '.join(map(str, periods))})")


def metrics_aggregator_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain minute, hour and day rollups per component in the platform's local time.

    There is no watermark, so late readings are always counted. The hour repeated at the end of DST
    is a single period. The rollup table is the only state: each micro-batch is aggregated by
    minute, rolled up to hours and days, and merged into the existing rows.
    """
    records = stream_table(
        spark, get_platform_table(data_dir, "metric-records").without_watermark()
    )
    readings = platform.filter_numeric(
        records.selectExpr(*COMPONENT_KEY, "`on`", "`value` AS raw_value")
    )
    local_readings = with_non_null_column(
        platform.filter_not_null(readings, *COMPONENT_KEY),
        "local",
        local_ms("`on`", DEFAULT_TIME_ZONE),
    )
    grains_sql = ", ".join(
        f"'{grain}', {length_ms}L" for grain, length_ms in GRAINS.items()
    )
    job = Job(spark, "metrics-aggregator", run)
    schema = """aid STRING, cid STRING, grain STRING, start_ms BIGINT, readings BIGINT,
        value_min DOUBLE, value_max DOUBLE, value_sum DOUBLE"""
    table = KeyedTable(
        spark, job.path("rollups"), schema, [*COMPONENT_KEY, "grain", "start_ms"]
    )
    agg_funcs = {
        "readings": F.sum,
        "value_min": F.min,
        "value_max": F.max,
        "value_sum": F.sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def merge_batch(batch: DataFrame, token: str) -> None:
        updates = (
            batch.groupBy(*COMPONENT_KEY, "minute")
            .agg(*agg_exprs)
            .selectExpr(
                "*", f"stack({len(GRAINS)}, {grains_sql}) AS (grain, length_ms)"
            )
            .withColumn("start_ms", F.expr("minute - pmod(minute, length_ms)"))
            .groupBy(*table.keys)
            .agg(*agg_exprs)
        )
        if not table.tokens():
            table.commit(updates.sortWithinPartitions("start_ms"), token)
            return
        with cached(updates):
            existing = _read_affected_periods(table, updates, "start_ms").join(
                updates, table.keys, "left_semi"
            )
            merged = updates.unionByName(existing).groupBy(*table.keys).agg(*agg_exprs)
            table.commit(merged.sortWithinPartitions("start_ms"), token)

    value_exprs = (f"dvalue AS value_{name}" for name in ("min", "max", "sum"))
    minute_expr = f"local - pmod(local, {MINUTE_MS}) AS minute"
    job.run(
        local_readings.selectExpr(
            *COMPONENT_KEY, minute_expr, "1L AS readings", *value_exprs
        ),
        merge_batch,
    )
    return table.read().select(
        *COMPONENT_KEY,
        "grain",
        millis_to_timestamp_ntz("start_ms").alias("period_start"),
        *agg_funcs,
        (F.col("value_sum") / F.col("readings")).alias("value_avg"),
    )


def rollup_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_from: str = BACKFILL_FROM,
) -> DataFrame:
    """Build an hourly rollup, then merge in the readings logged at or after ``backfill_from``.

    ``outcome`` indicates whether the backfill 'kept', 'inserted' or 'updated' a row.
    """
    rollup = HourlyRollup(
        spark, output_dir or generate_unique_path(spark, "hourly-rollup")
    )
    metrics = platform.read(spark, data_dir, "metrics")
    is_initial = f"log_time < TIMESTAMP_NTZ '{backfill_from}'"
    rollup.merge(metrics.filter(is_initial), "initial")
    rollup.merge(metrics.filter(f"NOT {is_initial}"), "backfill")
    return rollup.table.read().selectExpr(
        "* EXCEPT (first_load, last_load)",
        """CASE WHEN last_load = 'initial' THEN 'kept'
                WHEN first_load = 'initial' THEN 'updated'
                ELSE 'inserted' END AS outcome""",
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an HLL sketch per account and UTC date, and return approximate distinct reading counts.

    A reading is identified by component and event time. Sketches are mergeable, so the 'all' period
    needs no second scan, and counts a reading resent on another date only once.
    """
    metrics = platform.filter_not_null(
        platform.read(spark, data_dir, "metrics"), *COMPONENT_KEY, "on_ms"
    )
    daily = metrics.groupBy(
        "aid", F.col("log_time").cast("date").alias("log_date")
    ).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.xxhash64("cid", "on_ms"), SKETCH_BITS).alias("sketch"),
    )
    output_dir = output_dir or generate_unique_path(spark, "distinct-readings")
    sketches = store(daily, f"{output_dir}/sketches")
    return (
        sketches.withColumn("period", F.expr("explode(array(string(log_date), 'all'))"))
        .groupBy("aid", "period")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_readings"),
        )
    )


def stream_approx_active_components(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain approximate hourly active component counts, using one small HLL sketch per hour."""
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "cid", "on_ms"
    )
    # Hash the IDs first: HLL sketches ignore empty strings, which are valid IDs here.
    sketch = F.hll_sketch_agg(F.xxhash64("cid"), SKETCH_BITS)
    hourly = metrics.groupBy(period_start("on_ms", HOUR_MS).alias("hour_ms")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_estimate(sketch).alias("active_components"),
    )
    return (
        Job(spark, "active-components", run).upsert(hourly, "hours", ["hour_ms"]).read()
    )
