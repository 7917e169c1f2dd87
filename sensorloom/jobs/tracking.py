"""Stateful streaming jobs that track each component over time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.times import DAY_MS, HOUR_MS
from sensorloom.operators.frames import with_rolling_statistics
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.rows import prepare_for_skew_join
from sensorloom.operators.series import Series, greatest, latest, total
from sensorloom.session import defaults_applied
from sensorloom.sources import platform
from sensorloom.sources.platform import (
    ARRIVAL_ORDER,
    COMPONENT_KEY,
    EVENT_ORDER,
    RECORD_ID,
)
from sensorloom.sources.stored import TimeIndex
from sensorloom.streaming.dedup import run_deduplication
from sensorloom.streaming.event_time import WATERMARK_DELAY_MS
from sensorloom.streaming.expiry import (
    MAX_RETENTION_SETTING,
    MIN_RETENTION_SETTING,
    Retention,
    count_with_expiry,
)
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.streaming.ordered import (
    CARRIED_STATE,
    EventTimeBuffer,
    make_stateful_handler,
)
from sensorloom.streaming.views import ViewInput, MaterializedView, bucket_by_key

__all__ = [
    "stream_first_arrival_dedup",
    "stream_top_components",
    "stream_running_window",
    "stream_trailing_statistics",
    "stream_stoppage_pattern",
    "stream_idle_state_expiry",
    "stream_wall_clock_state_expiry",
]

_READING_ID_SCHEMA = "log_partition BIGINT, log_offset BIGINT, cid STRING"


def stream_first_arrival_dedup(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Deduplicate by component and event time, keeping the first arrival. State never expires."""
    job = Job(spark, "first-arrivals", run)
    dedup_key = [*COMPONENT_KEY, "on_ms"]
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), *dedup_key
    )
    readings = metrics.select(*dedup_key, "raw_value", "systemon_ms", *ARRIVAL_ORDER)
    table = job.table("readings", readings.drop("log_time").schema)
    run_deduplication(job, readings, dedup_key, ARRIVAL_ORDER, table.commit)
    return table.read()


def stream_top_components(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF, top_n: int = 3
) -> DataFrame:
    """Maintain each account's top N components, ranked by their latest value.

    Every component's latest value is kept in state, so the next highest is promoted when a top
    value drops. Components are ranked within buckets first, so a reading doesn't re-rank all
    components of a large account.
    """
    bucket_key = ["aid", "part"]

    def rank_components(
        rows: DataFrame, group_key: Sequence[str] = ("aid",)
    ) -> DataFrame:
        ranked = top_n_per_key(rows, group_key, [F.desc("dvalue"), "cid"], top_n)
        return ranked.select(*group_key, "place", "cid", "dvalue", "on_ms")

    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), *COMPONENT_KEY, "on_ms"
    )
    numeric_readings = platform.filter_numeric(metrics).select(
        *COMPONENT_KEY, bucket_by_key("cid"), *EVENT_ORDER, "dvalue"
    )
    inputs = {"rows": ViewInput(numeric_readings, [*bucket_key, "cid"], EVENT_ORDER)}
    job = Job(spark, "leaderboard", run)
    bucket_view = MaterializedView(
        job,
        "parts",
        inputs,
        partial(rank_components, group_key=bucket_key),
        [*bucket_key, "place"],
        bucket_key,
    )
    return (
        bucket_view.then("leaders", rank_components, ["aid", "place"], ["aid"])
        .run()
        .read()
    )


def stream_running_window(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Add each reading's row number, previous value, and running mean and max, by event time."""

    def compute_running_statistics(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        series = Series.of(
            batch,
            ["cid"],
            EVENT_ORDER,
            lambda window: {"previous_value": F.lag("dvalue").over(window)},
        ).running(
            reading_no=total(F.col("readings")),
            running_sum=total(F.col("value_sum")),
            running_max=greatest(F.col("value_max")),
        )
        output = series.rows.withColumn(
            "running_avg", F.col("running_sum") / F.col("reading_no")
        )
        next_state = batch.groupBy("cid").agg(
            F.max(F.struct(*EVENT_ORDER, "dvalue")).alias("newest"),
            F.sum("readings").alias("readings"),
            F.sum("value_sum").alias("value_sum"),
            F.max("value_max").alias("value_max"),
        )
        return output.filter(f"NOT {CARRIED_STATE}"), next_state.select("*", "newest.*")

    job = Job(spark, "running-statistics", run)
    # Treat each reading as a one-row partial aggregate, so it is aggregated like a state row.
    readings = platform.to_time_series(
        platform.stream(spark, data_dir, "metrics")
    ).selectExpr("*", "1L AS readings", "dvalue AS value_sum", "dvalue AS value_max")
    stats_schema = "reading_no BIGINT, previous_value DOUBLE, running_avg DOUBLE, running_max DOUBLE"
    table = job.table("readings", f"{_READING_ID_SCHEMA}, {stats_schema}")
    handler = make_stateful_handler(
        job, readings.schema, ["cid"], compute_running_statistics, table
    )
    EventTimeBuffer(job, readings, "on_ms", delay_ms).run(handler)
    return table.read()


def stream_trailing_statistics(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    span_ms: int = HOUR_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Add the component's rolling count, mean and max over the last ``span_ms`` to each reading.

    Both window bounds are inclusive. The output table is the job's only state: batches are
    processed in event-time order, and each reads back the rows of the preceding ``span_ms``.
    """
    if span_ms <= 0:
        raise ValueError("the span must be positive")
    job = Job(spark, "trailing-statistics", run)
    stats_schema = "span_count BIGINT, span_avg DOUBLE, span_max DOUBLE"
    table = job.table(
        "readings", f"{_READING_ID_SCHEMA}, on_ms BIGINT, dvalue DOUBLE, {stats_schema}"
    )
    index = TimeIndex(table, "on_ms")

    def process_batch(batch: DataFrame, token: str) -> None:
        min_ms, max_ms = batch.agg(F.min("on_ms"), F.max("on_ms")).first()
        if min_ms is None:
            return
        lookback = index.read_between(min_ms - span_ms, min_ms, before=token)
        batch_components = prepare_for_skew_join(batch.select("cid").distinct())
        combined = batch.unionByName(
            lookback.select(*batch.columns).join(batch_components, "cid", "left_semi")
        )
        rolling_stats = (
            with_rolling_statistics(
                combined, ["cid"], "on_ms", RECORD_ID, "dvalue", span_ms
            )
            .filter(F.col("on_ms") >= min_ms)
            .withColumn("span_avg", F.col("span_sum") / F.col("span_count"))
        )
        index.commit(rolling_stats, token, newest=max_ms)

    readings = platform.to_time_series(
        platform.stream(spark, data_dir, "metrics")
    ).drop("log_time")
    EventTimeBuffer(job, readings, "on_ms", delay_ms).run(process_batch)
    return table.read()


def stream_stoppage_pattern(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    within_ms: int = DAY_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Match 'running', one or more 'stopped' or 'fault', then 'running' within ``within_ms``.

    Any status other than 'stopped' or 'fault' ends the current segment of readings and starts the
    next. Segments are aggregated, so they can be of any length. The open segment is kept in state
    as a single row at its start position.
    """

    def match_stoppages(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        exploded = batch.withColumn(
            "inside", F.expr("explode(if(down, array(true), array(false, true)))")
        )
        segment_start = F.when(
            F.expr("inside AND NOT down"), F.struct(*EVENT_ORDER, "running", "down")
        )
        segments = (
            Series.of(exploded, ["cid"], [*EVENT_ORDER, "inside"])
            .running(opening=latest(segment_start))
            .rows.filter("opening IS NOT NULL")
            .groupBy("cid", "opening")
            .agg(
                F.expr("sum(down_readings) FILTER (WHERE inside) AS down_readings"),
                F.expr("min(down_ms) FILTER (WHERE inside) AS down_ms"),
                F.expr("bool_or(had_fault AND inside) AS had_fault"),
                F.expr("max(on_ms) FILTER (WHERE NOT inside) AS end_ms"),
                F.expr("bool_or(running AND NOT inside) AS resumed"),
            )
            .selectExpr("*", "opening.*", "opening.on_ms AS start_ms")
        )
        is_within_limit = f"try_subtract(end_ms, start_ms) <= {within_ms}"
        matches = segments.filter(
            f"running AND down_readings > 0 AND resumed AND {is_within_limit}"
        )
        return matches, segments.filter("end_ms IS NULL")

    job = Job(spark, "stoppages", run)
    metrics = platform.stream(spark, data_dir, "metrics").filter("data_type = 'String'")
    statuses = (
        platform.filter_not_null(metrics, "cid", "on_ms", "raw_value")
        .withColumn("down", F.col("raw_value").isin("stopped", "fault"))
        .selectExpr(
            "cid",
            *EVENT_ORDER,
            "raw_value = 'running' AS running",
            "down",
            "bigint(down) AS down_readings",
            "if(down, on_ms, NULL) AS down_ms",
            "raw_value = 'fault' AS had_fault",
        )
    )
    time_schema = "start_ms BIGINT, down_ms BIGINT, end_ms BIGINT"
    table = job.table(
        "stoppages",
        f"{_READING_ID_SCHEMA}, {time_schema}, down_readings BIGINT, had_fault BOOLEAN",
    )
    handler = make_stateful_handler(
        job, statuses.schema, ["cid"], match_stoppages, table
    )
    EventTimeBuffer(job, statuses, "on_ms", delay_ms).run(handler)
    return table.read()


def stream_idle_state_expiry(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Count readings per component, expiring state after six idle hours of arrival time.

    Set ``spark.sensorloom.state.minIdleRetentionMs`` on the session to override the retention.
    """
    with defaults_applied(spark, {MIN_RETENTION_SETTING: str(6 * HOUR_MS)}):
        retention = Retention.from_settings(spark)
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "cid"
    )
    job = Job(spark, "recent-counts", run)
    return count_with_expiry(job, metrics, "cid", retention, clock="log_time").read()


def stream_wall_clock_state_expiry(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Count readings per component, expiring state after one to two idle hours of processing time.

    Set ``spark.sensorloom.state.*IdleRetentionMs`` on the session to override those bounds.
    """
    retention_defaults = {
        MIN_RETENTION_SETTING: str(HOUR_MS),
        MAX_RETENTION_SETTING: str(2 * HOUR_MS),
    }
    with defaults_applied(spark, retention_defaults):
        retention = Retention.from_settings(spark)
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "cid"
    )
    return count_with_expiry(
        Job(spark, "live-counts", run), metrics, "cid", retention
    ).read()
