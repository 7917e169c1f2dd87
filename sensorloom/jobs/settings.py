"""Jobs that consume the component settings upsert topic.

Each record upserts one component's profile, gain and bias, or deletes them with a tombstone (null
payload). Records with a malformed key or payload are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.declarations import get_platform_table
from sensorloom.functions.times import epoch_ms
from sensorloom.operators.aggregates import Aggregate, Aggregates
from sensorloom.operators.asof import (
    IS_VERSION,
    SIDE_FILTERS,
    VERSION,
    resolve_versions,
    build_timeline,
)
from sensorloom.operators.changelog import DELETED, filter_changelog, with_retractions
from sensorloom.operators.keyed import last_per_key
from sensorloom.sources import platform, topics
from sensorloom.sources.platform import (
    COMPONENT_KEY,
    EVENT_ORDER,
    RECORD_SCHEMA,
    RECORD_ID,
)
from sensorloom.sources.stored import KeyedTable
from sensorloom.streaming.event_time import WATERMARK_DELAY_MS
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.streaming.ordered import (
    CARRIED_STATE,
    EventTimeBuffer,
    make_stateful_handler,
)
from sensorloom.streaming.views import ViewInput, MaterializedView, bucket_by_key
from sensorloom.workspace import materialize

__all__ = [
    "upsert_table_snapshot",
    "upsert_changelog",
    "upsert_merge_job",
    "upsert_filter_sink",
    "stream_upsert_aggregate",
    "stream_upsert_join",
    "calibrated_readings_asof",
    "stream_calibrated_readings",
]

VALUE_COLUMNS = ("profile", "gain", "bias")
LOG_ORDER = ("log_offset", "log_partition")


def setting_changes(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Return the topic's upserts and deletes with their log positions."""
    table = get_platform_table(data_dir, "settings")
    return topics.read_changes(spark, table, streaming).drop(*topics.CHANGE_ORDER)


def upsert_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's current setting and its log offset."""
    settings = topics.read_table(spark, get_platform_table(data_dir, "settings"))
    return settings.select(*COMPONENT_KEY, *VALUE_COLUMNS, "log_offset")


def upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the topic to a changelog of inserts, deletes, and before/after rows for updates."""
    changes = materialize(setting_changes(spark, data_dir), "setting-changes")
    changelog = with_retractions(changes, COMPONENT_KEY, LOG_ORDER, VALUE_COLUMNS)
    return changelog.select(*RECORD_ID, "change", *COMPONENT_KEY, *VALUE_COLUMNS)


def upsert_merge_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Merge the topic into a stored table by UTC date and return the snapshot after each date.

    Previously merged dates aren't decoded again. Unless the input is final, the latest date is
    considered incomplete and is deferred to a later run.
    """
    job = Job(spark, "settings-merge", run)
    load_date = F.col("log_time").cast("date").alias("load_date")
    changes = setting_changes(spark, data_dir).select("*", load_date)
    table = KeyedTable(
        spark, job.path("settings"), changes.schema, COMPONENT_KEY, LOG_ORDER
    )

    distinct_dates = (
        platform.read(spark, data_dir, "setting_records").select(load_date).distinct()
    )
    # This collects only one row per load date.
    dates = sorted(str(row.load_date) for row in distinct_dates.collect())
    pending_dates = sorted(
        set(dates if run.final else dates[:-1]) - set(table.tokens())
    )
    if pending_dates:
        recent_changes = changes.filter(
            f"log_time >= TIMESTAMP_NTZ '{pending_dates[0]}'"
        )
        latest_changes = last_per_key(
            recent_changes, [*COMPONENT_KEY, "load_date"], LOG_ORDER
        )
        daily_changes = materialize(
            latest_changes, "setting-loads", partition_by=["load_date"]
        )
        for date in pending_dates:
            table.commit(daily_changes.filter(f"load_date = DATE '{date}'"), date)
    return table.history().selectExpr(
        "date(version) AS load_date", *COMPONENT_KEY, *VALUE_COLUMNS
    )


def upsert_filter_sink(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Forward settings whose profile isn't 'off' to another upsert topic and return its log.

    Deleting or switching off a setting emits a tombstone. Each output record keeps the log
    position of its source record, which preserves per-key ordering.
    """
    job = Job(spark, "active-settings", run)
    output_log = job.table("active_settings", RECORD_SCHEMA)
    output_log.create()
    target = get_platform_table(data_dir, "settings").with_options(
        {"path": output_log.path}
    )

    def forward_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Drop stale records that precede the last log position processed for their key.
        last_positions = changes.filter(CARRIED_STATE).select(
            *COMPONENT_KEY, F.struct(*LOG_ORDER).alias("reached")
        )
        current_changes = changes.join(
            last_positions, list(COMPONENT_KEY), "left"
        ).filter(F.col("reached").isNull() | (F.struct(*LOG_ORDER) >= F.col("reached")))
        changelog = current_changes.withColumnRenamed("deleted", DELETED)
        filtered = filter_changelog(
            changelog, COMPONENT_KEY, LOG_ORDER, F.col("profile") != "off"
        )
        records = topics.encode_rows(
            target, filtered.filter(f"NOT {CARRIED_STATE}"), *RECORD_ID, "log_time"
        )
        next_state = last_per_key(changes, COMPONENT_KEY, LOG_ORDER)
        return records.withColumn("topic", F.lit("active-settings")), next_state

    # Make the delete flag a regular column so deletes are kept in state like any other change.
    source = setting_changes(spark, data_dir, streaming=True).withColumnRenamed(
        DELETED, "deleted"
    )
    job.run(
        source,
        make_stateful_handler(
            job, source.schema, COMPONENT_KEY, forward_changes, output_log
        ),
    )
    output_changes = topics.read_changes(spark, target)
    return output_changes.select(
        *RECORD_ID, *COMPONENT_KEY, F.col(DELETED).alias("deleted"), *VALUE_COLUMNS
    )


def stream_upsert_aggregate(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain the component count and gain statistics per account and profile.

    Replaced and deleted settings are retracted, and groups that become empty are deleted. Accounts
    are pre-aggregated by bucket, so a change doesn't rescan all settings of a large account.
    """
    aggregates = Aggregates(
        [
            Aggregate("component_count", "count", "*"),
            Aggregate("gain_avg", "avg", "gain"),
            Aggregate("gain_max", "max", "gain"),
        ]
    )
    group_key = ["aid", "profile"]
    bucket_key = ["aid", "part"]

    def aggregate_by_bucket(settings: DataFrame) -> DataFrame:
        return (
            aggregates.with_parts(settings)
            .groupBy(*bucket_key, "profile")
            .agg(*aggregates.merges())
        )

    def aggregate_by_profile(parts: DataFrame) -> DataFrame:
        return (
            parts.groupBy(*group_key)
            .agg(*aggregates.merges())
            .select(*group_key, *aggregates.results())
        )

    changes = setting_changes(spark, data_dir, streaming=True)
    changes = changes.select(
        *COMPONENT_KEY, bucket_by_key("cid"), "profile", "gain", *LOG_ORDER, DELETED
    )
    inputs = {"settings": ViewInput(changes, [*bucket_key, "cid"], LOG_ORDER)}
    job = Job(spark, "profile-usage", run)
    bucket_view = MaterializedView(
        job, "parts", inputs, aggregate_by_bucket, [*bucket_key, "profile"], bucket_key
    )
    return (
        bucket_view.then("profile_usage", aggregate_by_profile, group_key, ["aid"])
        .run()
        .read()
    )


def stream_upsert_join(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain a join of each component's latest numeric reading with its current setting.

    A row is updated when either side changes, and deleted when its setting is deleted.
    """

    def join_settings(readings: DataFrame, settings: DataFrame) -> DataFrame:
        joined = readings.join(settings, list(COMPONENT_KEY))
        return joined.select(*COMPONENT_KEY, "on_ms", "dvalue", *VALUE_COLUMNS)

    metrics = platform.filter_not_null(
        platform.stream(spark, data_dir, "metrics"), *COMPONENT_KEY, "on_ms"
    )
    numeric_readings = platform.filter_numeric(metrics).select(
        *COMPONENT_KEY, *EVENT_ORDER, "dvalue"
    )
    inputs = {
        "readings": ViewInput(numeric_readings, COMPONENT_KEY, EVENT_ORDER),
        "settings": ViewInput(
            setting_changes(spark, data_dir, streaming=True), COMPONENT_KEY, LOG_ORDER
        ),
    }
    job = Job(spark, "readings-with-settings", run)
    return (
        MaterializedView(
            job, "joined", inputs, join_settings, COMPONENT_KEY, COMPONENT_KEY
        )
        .run()
        .read()
    )


def calibrated_readings_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each numeric reading with the setting in effect at its event time.

    A delete ends a setting's validity. If the setting or a value is missing, gain defaults to 1
    and bias to 0.
    """
    changes = materialize(setting_changes(spark, data_dir), "setting-changes")
    return _apply_calibration(
        _union_readings_and_settings(platform.read(spark, data_dir, "metrics"), changes)
    )


def stream_calibrated_readings(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    delay_ms: int = WATERMARK_DELAY_MS,
    idle_ms: int | None = None,
) -> DataFrame:
    """Calibrate streaming readings with the settings in effect at their event time.

    A reading is buffered until both streams have passed its event time, so it gets the same setting
    as in ``calibrated_readings_asof``. Only each component's latest change, which may be a delete,
    is kept in state between batches. ``idle_ms`` limits how long a reading waits, in event time,
    for an idle settings topic. A late setting still applies to subsequent readings.
    """

    def calibrate(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _apply_calibration(timeline), last_per_key(
            platform.filter_not_null(timeline, VERSION), COMPONENT_KEY, [VERSION]
        )

    changes = setting_changes(spark, data_dir, streaming=True)
    events = _union_readings_and_settings(
        platform.stream(spark, data_dir, "metrics"), changes
    )
    job = Job(spark, "calibrated-readings", run)
    table = job.table(
        "readings",
        """log_partition BIGINT, log_offset BIGINT, dvalue DOUBLE, setting_offset BIGINT,
           calibrated DOUBLE""",
    )
    handler = make_stateful_handler(job, events.schema, COMPONENT_KEY, calibrate, table)
    EventTimeBuffer(
        job, events, "on_ms", delay_ms, SIDE_FILTERS, idle_ms, IS_VERSION
    ).run(handler)
    return table.read()


def _union_readings_and_settings(metrics: DataFrame, changes: DataFrame) -> DataFrame:
    """Union numeric readings and setting changes into one timeline for an as-of join."""
    shared_columns = [*COMPONENT_KEY, "on_ms", *RECORD_ID]
    readings = platform.filter_numeric(
        platform.filter_not_null(metrics, "on_ms")
    ).select(*shared_columns, "dvalue")
    settings = changes.withColumns(
        {
            # A setting takes effect at its log time, rounded up to a whole millisecond.
            "on_ms": epoch_ms("log_time + INTERVAL 999 MICROSECONDS"),
            "setting": F.when(~F.col(DELETED), F.struct("log_offset", "gain", "bias")),
        }
    )
    return build_timeline(readings, settings, shared_columns, LOG_ORDER, ["setting"])


def _apply_calibration(timeline: DataFrame) -> DataFrame:
    return resolve_versions(timeline, COMPONENT_KEY, "on_ms", RECORD_ID).selectExpr(
        *RECORD_ID,
        "dvalue",
        "version.setting.log_offset AS setting_offset",
        "dvalue * nvl(version.setting.gain, 1) + nvl(version.setting.bias, 0) AS calibrated",
    )
