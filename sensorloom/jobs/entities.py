"""Entity version history and temporal joins between readings and entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.documents import json_field
from sensorloom.functions.times import HOUR_MS
from sensorloom.operators.asof import (
    IS_VERSION,
    SIDE_FILTERS,
    VERSION,
    resolve_versions,
    build_timeline,
)
from sensorloom.operators.interval import IntervalJoin
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.series import Series, total
from sensorloom.sources import platform
from sensorloom.sources.platform import EVENT_ORDER, RECORD_ID
from sensorloom.streaming.event_time import WATERMARK_DELAY_MS
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.streaming.ordered import EventTimeBuffer, make_stateful_handler
from sensorloom.workspace import generate_unique_path, store

__all__ = [
    "entity_version_history",
    "stream_entity_asof",
    "entity_update_interval_join",
]


def entity_version_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return each entity's version history with validity intervals (SCD Type 2).

    If several updates share a timestamp, the last to arrive is kept. Each interval ends where the
    next begins, and the current version has a null end time.
    """
    is_version = F.expr("valid_to_ms IS DISTINCT FROM on_ms")
    updates = Series.of(
        _get_entity_versions(platform.read(spark, data_dir, "entity_updates")),
        ["entity_id"],
        EVENT_ORDER,
        lambda window: {"valid_to_ms": F.lead("on_ms").over(window)},
    )
    history = (
        updates.running(version_no=total(is_version.cast("long")))
        .rows.filter(is_version)
        .selectExpr(
            "entity_id",
            "on_ms AS valid_from_ms",
            "valid_to_ms",
            "version_no",
            "parent_id",
            "status",
        )
    )
    folder = folder or generate_unique_path(spark, "entity-history")
    return store(history, f"{folder}/history")


def stream_entity_asof(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    delay_ms: int = WATERMARK_DELAY_MS,
    idle_ms: int | None = None,
) -> DataFrame:
    """As-of join each streamed reading to the version of its machine valid at its event time.

    A reading is buffered until both streams have passed its event time. Only each entity's latest
    version is kept in state between batches. Readings that precede the first version are dropped.
    ``idle_ms`` limits how long, in event time, a reading is buffered if the updates topic is idle.
    """

    def join_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        resolved = resolve_versions(batch_df, ["entity_id"], "on_ms", RECORD_ID)
        joined = platform.filter_not_null(resolved, VERSION).selectExpr(
            "*", f"{VERSION}.on_ms AS version_ms", f"{VERSION}.status"
        )
        return joined, last_per_key(
            platform.filter_not_null(batch_df, VERSION), ["entity_id"], [VERSION]
        )

    components = platform.filter_not_null(
        platform.read(spark, data_dir, "components"), "entity_id"
    )
    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), "on_ms"
    )
    common_columns = ["entity_id", "on_ms", *RECORD_ID]
    readings = metrics.join(components.select("cid", "entity_id"), "cid").select(
        *common_columns
    )
    versions = _get_entity_versions(platform.stream(spark, data_dir, "entity_updates"))
    timeline = build_timeline(
        readings, versions, common_columns, EVENT_ORDER, ["status"]
    )

    job = Job(spark, "readings-with-machines", run)
    table = job.table(
        "readings",
        """log_partition BIGINT, log_offset BIGINT, on_ms BIGINT, entity_id STRING,
           version_ms BIGINT, status STRING""",
    )
    handler = make_stateful_handler(
        job, timeline.schema, ["entity_id"], join_batch, table
    )
    EventTimeBuffer(
        job, timeline, "on_ms", delay_ms, SIDE_FILTERS, idle_ms, IS_VERSION
    ).run(handler)
    return table.read()


def entity_update_interval_join(
    spark: SparkSession, data_dir: str, reach_ms: int = HOUR_MS
) -> DataFrame:
    """Compare each sensor's readings before and after every update to its machine.

    A reading counts toward every update within ``reach_ms``. Readings are pre-aggregated by sensor
    and timestamp, so a stuck device clock contributes only one row to the join.
    """
    components = platform.filter_not_null(
        platform.read(spark, data_dir, "components"), "entity_id"
    )
    totals_by_timestamp = (
        platform.to_time_series(platform.read(spark, data_dir, "metrics"))
        .groupBy("cid", "on_ms")
        .agg(F.count("*").alias("readings"), F.sum("dvalue").alias("value_sum"))
        .join(components.select("cid", "entity_id"), "cid")
    )
    updates = platform.read(spark, data_dir, "entity_updates")
    joined = IntervalJoin(
        ["entity_id"], "on_ms", "update_ms", -reach_ms, reach_ms
    ).join(
        totals_by_timestamp,
        updates.selectExpr(*RECORD_ID, "entity_id", "on_ms AS update_ms"),
    )

    def build_aggregates(prefix: str, condition: str) -> list[Column]:
        count_sql = f"sum(readings) FILTER (WHERE {condition})"
        mean_sql = f"sum(value_sum) FILTER (WHERE {condition}) / {count_sql}"
        return [
            F.expr(f"nvl({count_sql}, 0) AS {prefix}_count"),
            F.expr(f"{mean_sql} AS {prefix}_avg"),
        ]

    return joined.groupBy(*RECORD_ID, "cid", "entity_id", "update_ms").agg(
        *build_aggregates("before", "on_ms < update_ms"),
        *build_aggregates("after", "on_ms >= update_ms"),
    )


def _get_entity_versions(updates: DataFrame) -> DataFrame:
    return platform.filter_not_null(updates, "entity_id", "on_ms").select(
        "entity_id",
        *EVENT_ORDER,
        "parent_id",
        json_field("doc", "'status'").alias("status"),
    )
