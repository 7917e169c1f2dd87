"""Declarative jobs defined entirely by tables, views and inserts in ``sensorloom/declarations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.declarations import COLUMN_NAMES, DECLARATIONS, PLATFORM_TABLES
from sensorloom.jobs.packaged import PackagedJob, ensure_job_folder, get_path_variables
from sensorloom.operators.rows import prepare_for_skew_join, union_all
from sensorloom.plans.deployment import deploy_files, find_job
from sensorloom.plans.script import submit_script
from sensorloom.sources.platform import READING_COLUMNS
from sensorloom.sources.topics import read_table
from sensorloom.streaming.job import ONE_OFF, RunOptions

__all__ = [
    "metrics_copy_job",
    "latest_reading_job",
    "entity_state_job",
    "statement_set_fanout",
    "stream_processing_time",
    "open_alerts_job",
    "hourly_traffic_job",
    "declared_temporal_join",
    "declared_first_row_dedup",
    "declared_state_retention",
    "declared_window_distinct",
    "declared_running_aggregates",
    "sensor_dropout_job",
    "entity_link_check_job",
    "declared_set_run",
    "sql_script_submit",
]


def metrics_copy_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Stream the JSON metrics topic into another topic and return the copied readings.

    Payloads that aren't JSON objects are dropped. All other records are kept, including duplicates.
    """
    job = PackagedJob(spark, "metrics_copy", data_dir, run)
    job.run("metrics-copy")
    return (
        job.read("metrics-copy")
        .withColumnsRenamed(COLUMN_NAMES)
        .select(*READING_COLUMNS)
    )


def latest_reading_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain an upsert topic with the latest reading per component and return its rows.

    Readings are ordered by device event time, so a late arrival never overwrites a newer reading.
    """
    job = PackagedJob(spark, "latest_reading", data_dir, run)
    job.run("latest-reading")
    return job.read("latest-reading")


def entity_state_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain a keyed table of each entity's current type, parent, status and firmware.

    The latest update replaces the entire row, even if its document is malformed.
    """
    job = PackagedJob(spark, "entity_state", data_dir, run)
    job.run("entity-state")
    return job.read("entity-state")


def statement_set_fanout(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Fan out one stream to two append sinks and an upsert sink, and return all their rows."""
    job = PackagedJob(spark, "fanout", data_dir, run)
    job.run("fanout")
    sinks = ("numbers", "review", "latest")
    return union_all(
        job.read(sink).select(F.lit(sink).alias("sink"), "*") for sink in sinks
    )


def stream_processing_time(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Add the micro-batch processing time to each reading as ``proc_time``."""
    job = PackagedJob(spark, "handled_readings", data_dir, run)
    job.run("handled-readings")
    return job.read("handled-readings")


def open_alerts_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain an upsert topic of the rules violated by each component's latest reading.

    A tombstone is emitted when the component returns to normal or its setting disables the alert.
    The statement reads a versioned view and an upsert table, so it is recomputed per component.
    """
    job = PackagedJob(spark, "open_alerts", data_dir, run)
    job.run("open-alerts")
    return job.read("open-alerts")


def hourly_traffic_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Append traffic per account and local hour once the declared watermark closes the window.

    Readings without an account are grouped under a null key.
    """
    job = PackagedJob(spark, "hourly_traffic", data_dir, run)
    job.run("hourly-traffic")
    return job.read("hourly-traffic")


def declared_temporal_join(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Enrich each measurement with its machine state and component profile as of its event time.

    A deleted setting or a missing state yields null.
    """
    job = PackagedJob(spark, "machine_context", data_dir, run)
    job.run("machine-context")
    return job.read("machine-context")


def declared_first_row_dedup(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Deduplicate updates by entity and firmware, keeping the earliest by event time.

    An earlier update takes precedence even if it arrives later. A firmware rollback adds no row.
    """
    job = PackagedJob(spark, "firmware_log", data_dir, run)
    job.run("firmware-log")
    return job.read("firmware-log")


def declared_state_retention(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Join each component's latest reading to its account's totals, with a state TTL on both.

    State for a component or account expires after more than an hour of inactivity in log time.
    """
    job = PackagedJob(spark, "recent_activity", data_dir, run)
    job.run("recent-activity")
    return job.read("recent-readings").join(
        prepare_for_skew_join(job.read("recent-accounts")), "aid"
    )


def declared_window_distinct(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Compute exact distinct counts of accounts, channels and payloads per service and UTC hour.

    Each window is appended once the watermark closes it. Topics that aren't valid channel names
    are grouped under a null service.
    """
    job = PackagedJob(spark, "service_reach", data_dir, run)
    job.run("service-reach")
    return job.read("service-reach")


def declared_running_aggregates(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Add the account's cumulative volume, trailing one-minute rate and mean delay to each reading.

    Readings with the same timestamp share the same volume and rate. The mean delay is a moving
    average over the last 100 readings.
    """
    job = PackagedJob(spark, "account_meter", data_dir, run)
    job.run("account-meter")
    return job.read("account-meter")


def sensor_dropout_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Detect runs of unparseable sensor values between two numeric readings at most a day apart.

    Each row contains the ID of the last valid reading, the number of invalid readings, and the
    values before and after the dropout.
    """
    job = PackagedJob(spark, "dropouts", data_dir, run)
    job.run("dropouts")
    return job.read("dropouts")


def entity_link_check_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Maintain a keyed table of entities whose parent is unknown or not active.

    A row is updated when the child or its parent changes, and deleted once the reference is valid.
    """
    job = PackagedJob(spark, "broken_links", data_dir, run)
    job.run("broken-links")
    return job.read("broken-links")


def declared_set_run(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Aggregate the latest readings of registered components by account and kind.

    Runs declaration files with chained views the same way as ``python -m sensorloom deploy``.
    """
    run = ensure_job_folder(spark, run, "current-values")
    paths = [PLATFORM_TABLES, DECLARATIONS / "current_values.yaml"]
    (job,) = deploy_files(spark, paths, run, **get_path_variables(data_dir, run))
    job.wait()
    return read_table(spark, job.statements.table("current_values"))


def sql_script_submit(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Insert readings of type 'Number' into a typed table, with their local timestamps.

    Submits a SQL script the same way as ``python -m sensorloom submit``.
    """
    run = ensure_job_folder(spark, run, "numeric-readings")
    script = (DECLARATIONS / "numeric_readings.sql").read_text(encoding="utf-8")
    job = find_job(
        submit_script(spark, script, run, **get_path_variables(data_dir, run))
    )
    job.wait()
    return read_table(spark, job.statements.table("numeric_readings"))
