"""Windowed aggregations over the stream of readings.

The watermark trails the latest event time by five seconds. Each window is appended once, and only
when the watermark reaches its end. The window comes first in every grouping key, which colocates
its entries in the state store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    millis_to_timestamp_ntz,
    local_ms,
    period_start,
)
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.sources import platform
from sensorloom.sources.platform import COMPONENT_KEY, DEFAULT_TIME_ZONE
from sensorloom.streaming.event_time import (
    repartition_by_period,
    event_ms,
    session,
    time_window,
    watermark_ms,
    with_watermark,
)
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.workspace import Folder

__all__ = [
    "stream_tumbling_window",
    "stream_hopping_window",
    "stream_cumulating_window",
    "stream_window_leaders",
    "stream_session_window",
    "stream_silence_alerts",
    "stream_late_data",
    "stream_processing_time_window",
]

_LOG = logging.getLogger(__name__)


def stream_tumbling_window(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    length_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Aggregate each component's values over tumbling windows in the platform's local time."""
    readings = platform.to_time_series(platform.stream(spark, data_dir, "metrics"))
    windows = (
        with_watermark(
            readings.select("cid", "on_ms", "dvalue"),
            local_ms.sql("on_ms", DEFAULT_TIME_ZONE),
        )
        .groupBy(time_window(length_ms), "cid")
        .agg(
            F.count("*").alias("readings"),
            F.min("dvalue").alias("value_min"),
            F.max("dvalue").alias("value_max"),
            F.avg("dvalue").alias("value_avg"),
        )
        .selectExpr(
            "cid",
            f"{millis_to_timestamp_ntz.sql(event_ms('window.start'))} AS window_start",
            f"{millis_to_timestamp_ntz.sql(event_ms('window.end'))} AS window_end",
            "* EXCEPT (cid, window)",
        )
    )
    return Job(spark, "component-windows", run).append(windows, "windows").read()


def stream_hopping_window(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    length_ms: int = HOUR_MS,
    slide_ms: int = 15 * MINUTE_MS,
) -> DataFrame:
    """Count each account's readings and distinct components in hopping windows.

    State holds a count per component, which spreads a large account across tasks and makes the
    distinct count exact. A window closes for all components in the same batch, which then rolls
    their counts up by account.
    """

    def aggregate_by_account(closed_windows: DataFrame) -> DataFrame:
        return closed_windows.groupBy("aid", "start_ms", "end_ms").agg(
            F.sum("count").alias("readings"), F.count("cid").alias("component_count")
        )

    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "aid", "on_ms"
    )
    counts = _count_by_component_window(metrics, length_ms, slide_ms)
    job = _create_job_for_backlog(spark, data_dir, "account-activity", run)
    return job.append(counts, "windows", aggregate_by_account).read()


def stream_cumulating_window(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    step_ms: int = 4 * HOUR_MS,
) -> DataFrame:
    """Report each account's cumulative usage since midnight UTC, every ``step_ms``.

    The result is used for daily quota checks. It is computed as a one-day hopping window that
    only counts readings since the most recent midnight.
    """
    if DAY_MS % step_ms:
        raise ValueError("the step must divide a day")
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "aid", "on_ms"
    )
    reading_sizes = metrics.selectExpr(
        "aid", "on_ms", "nvl(octet_length(raw_value), 0) AS bytes"
    )
    usage = (
        with_watermark(reading_sizes, "on_ms")
        .select(
            "*",
            time_window(DAY_MS, step_ms),
            period_start("on_ms", DAY_MS).alias("start_ms"),
        )
        .filter(f"{event_ms('window.end')} <= start_ms + {DAY_MS}")
        .groupBy("aid", "start_ms", "window")
        .agg(F.count("*").alias("readings"), F.sum("bytes").alias("value_bytes"))
        .selectExpr(
            "aid",
            "start_ms",
            f"{event_ms('window.end')} AS end_ms",
            "readings",
            "value_bytes",
        )
    )
    return Job(spark, "usage-today", run).append(usage, "windows").read()


def stream_window_leaders(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    length_ms: int = HOUR_MS,
    top_n: int = 10,
) -> DataFrame:
    """Emit the fleet's top N components by reading count per closed window, breaking ties by ID."""

    def rank_components(closed_windows: DataFrame) -> DataFrame:
        ranked = top_n_per_key(
            closed_windows, ["start_ms"], [F.desc("count"), *COMPONENT_KEY], top_n
        )
        return ranked.selectExpr(
            "start_ms", "place", *COMPONENT_KEY, "count AS readings"
        )

    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), *COMPONENT_KEY, "on_ms"
    )
    counts = _count_by_component_window(metrics, length_ms)
    job = _create_job_for_backlog(spark, data_dir, "busiest-components", run)
    return job.append(counts, "leaders", rank_components).read()


def stream_session_window(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    gap_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Group each component's readings into sessions that end after ``gap_ms`` of inactivity.

    Readings are pre-aggregated by hour, so a high-volume component sends few rows to the state
    store.
    """
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "cid", "on_ms"
    )
    sessions = (
        _group_by_session(
            platform.with_dvalue(metrics).select("cid", "on_ms", "dvalue"), gap_ms
        )
        .agg(F.count("*").alias("readings"), F.max("dvalue").alias("value_max"))
        .selectExpr("cid", *_bounds("session_window"), "readings", "value_max")
    )
    job = _create_job_for_backlog(spark, data_dir, "component-sessions", run)
    return job.append(sessions, "sessions").read()


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    silence_ms: int = 6 * HOUR_MS,
) -> DataFrame:
    """Emit one alert each time a component is inactive for ``silence_ms`` of event time.

    Inactivity is detected as the end of a session window with that gap. All components advance
    the watermark, so the alert doesn't wait for the inactive component to report again.
    """
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "cid", "on_ms"
    )
    alerts = (
        _group_by_session(metrics.select("cid", "on_ms"), silence_ms)
        .agg(F.max("on_ms").alias("last_seen_ms"))
        .selectExpr(
            "cid", "last_seen_ms", f"{event_ms('session_window.end')} AS deadline_ms"
        )
    )
    return (
        _create_job_for_backlog(spark, data_dir, "silence-alerts", run)
        .append(alerts, "alerts")
        .read()
    )


def count_on_time_readings(
    job: Job, metrics: DataFrame, length_ms: int
) -> tuple[DataFrame, int]:
    """Count one delivery's readings per account and window, dropping those in closed windows.

    Returns all closed windows and the number of late readings dropped from this delivery. Spark's
    built-in metric counts partial aggregates, so late readings are counted before aggregation,
    using the previous delivery's watermark. The watermark and dropped count are persisted in the
    job's ``deliveries`` folder.
    """
    reports_dir = Folder(job.spark, job.path("deliveries"))
    report_names = reports_dir.names("delivery-")
    previous_watermark = (
        reports_dir.read_note(report_names[-1])["watermark_ms"]
        if report_names
        else None
    )
    is_late = (
        period_start("on_ms", length_ms)
        <= F.lit(previous_watermark).cast("long") - length_ms
    )
    readings = platform.filter_not_null(metrics, "aid", "on_ms").select("aid", "on_ms")
    counts = (
        with_watermark(
            readings.observe("late", F.count_if(is_late).alias("rows")), "on_ms"
        )
        .groupBy(time_window(length_ms), "aid")
        .count()
        .selectExpr(
            "aid", f"{event_ms('window.start')} AS start_ms", "count AS readings"
        )
    )
    windows = job.append(counts, "windows")

    query = job.queries[-1]
    observations = (
        progress.observedMetrics.get("late") for progress in query.recentProgress
    )
    dropped_count = sum(
        observation["rows"] for observation in observations if observation
    )
    current_watermark = watermark_ms(query)
    report = {
        "watermark_ms": (
            previous_watermark if current_watermark is None else current_watermark
        ),
        "dropped_rows": dropped_count,
    }
    reports_dir.write_note(f"delivery-{len(report_names):08d}.json", report)
    _LOG.info("%s dropped %d late readings", job.name, dropped_count)
    return windows.read(), dropped_count


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    split_time: str = "2024-10-28 00:00:00",
    length_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Count readings per account and window, replaying the log in two deliveries.

    Readings in the second delivery are dropped if the first closed their window, so an emitted
    window never changes. See ``count_on_time_readings`` for how the dropped count is reported.
    """
    job = Job(spark, "on-time-counts")
    metrics = platform.read(spark, data_dir, "metrics")
    input_table = job.table("inbox", "aid STRING, on_ms BIGINT")
    is_first_delivery = f"log_time < TIMESTAMP_NTZ '{split_time}'"
    for delivery, condition in {
        "first": is_first_delivery,
        "second": f"NOT {is_first_delivery}",
    }.items():
        input_table.commit(metrics.filter(condition), delivery)
        windows, _ = count_on_time_readings(job, input_table.stream(), length_ms)
    return windows


def stream_processing_time_window(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    length_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """Maintain each account's throughput in processing-time windows.

    Partial results are visible while a window is open, and its state is evicted once it ends.
    Readings without an account are counted under a null key.
    """
    throughput = (
        platform.stream(spark, data_dir, "metrics")
        .selectExpr(
            "aid",
            "nvl(octet_length(raw_value), 0) AS bytes",
            "current_timestamp() AS now",
        )
        .withWatermark("now", "0 seconds")
        .groupBy("aid", F.window("now", f"{length_ms} milliseconds"))
        .agg(F.count("*").alias("readings"), F.sum("bytes").alias("value_bytes"))
        .selectExpr(
            "aid",
            "window.start AS window_start",
            "window.end AS window_end",
            "readings",
            "value_bytes",
            f"readings * {SECOND_MS}D / {length_ms} AS readings_per_second",
        )
    )
    job = Job(spark, "account-throughput", run)
    return job.upsert(throughput, "throughput", ["aid", "window_start"]).read()


def _create_job_for_backlog(
    spark: SparkSession, data_dir: str, name: str, run: RunOptions
) -> Job:
    """Create a job whose task count, rather than task size, scales with the backlog of readings."""
    return Job(
        spark, name, run, platform.estimate_task_count(spark, data_dir, "metrics")
    )


def _count_by_component_window(
    metrics: DataFrame, length_ms: int, slide_ms: int | None = None
) -> DataFrame:
    watermarked = with_watermark(metrics.select(*COMPONENT_KEY, "on_ms"), "on_ms")
    # A period of several window lengths keeps most windows within a single partition.
    repartitioned = repartition_by_period(watermarked, COMPONENT_KEY, 4 * length_ms)
    counts = repartitioned.groupBy(
        time_window(length_ms, slide_ms), *COMPONENT_KEY
    ).count()
    return counts.selectExpr(*COMPONENT_KEY, *_bounds("window"), "count")


def _group_by_session(readings: DataFrame, gap_ms: int) -> GroupedData:
    repartitioned = repartition_by_period(
        with_watermark(readings, "on_ms"), ["cid"], HOUR_MS
    )
    return repartitioned.groupBy("cid", session(gap_ms))


def _bounds(window_col: str) -> list[str]:
    return [
        f"{event_ms(f'{window_col}.{bound}')} AS {bound}_ms"
        for bound in ("start", "end")
    ]
