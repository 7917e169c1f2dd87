"""Upgrade and recovery simulations for declared jobs, using recorded traffic.

An upgrade happens while a topic is still receiving data. To simulate this, recorded readings are
replayed into a dedicated topic one period at a time, and job versions are deployed in between.
"""

from __future__ import annotations

import threading

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.jobs.packaged import PackagedJob, ensure_job_folder
from sensorloom.sources import platform
from sensorloom.sources.topics import write_rows
from sensorloom.streaming.job import ONE_OFF
from sensorloom.workspace import Folder

__all__ = [
    "update_with_savepoint",
    "update_without_state",
    "reprocess_from_earliest",
    "lost_job_recovery",
]

STOPPED_AT = "2024-10-27 00:00:00"
UPDATED_AT = "2024-10-28 00:00:00"


class ReplayHarness(PackagedJob):
    """A packaged job whose source topic starts empty and is filled by replaying recorded readings.

    Only fields referenced by its statements are copied. The others are set to null.
    """

    def __init__(
        self, spark: SparkSession, file: str, data_dir: str, source: str = "metrics"
    ):
        options = ensure_job_folder(spark, ONE_OFF, file)
        super().__init__(spark, file, f"{options.folder}/replayed", options)
        self._topic = self.declarations.table(source)
        sql_text = " ".join(
            job.query_text for job in self.declarations.statement_sets().values()
        )
        sql_text += " ".join(
            field.expression or ""
            for field in self._topic.fields
            if field.name in sql_text
        )
        unused_fields = (
            field for field in self._topic.stored_schema if field.name not in sql_text
        )
        self._recorded = platform.read(spark, data_dir, "metrics").withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in unused_fields}
        )
        self._periods = 0
        self._replayed = "false"
        Folder(spark, self._topic.path).create()

    def replay(self, until: str | None = None) -> None:
        """Publish the remaining readings logged before ``until`` (UTC), or all of them if None."""
        cutoff_filter = f"log_time < TIMESTAMP_NTZ '{until}'" if until else "true"
        readings = self._recorded.filter(f"{cutoff_filter} AND NOT {self._replayed}")
        write_rows(self._topic, readings, f"period-{self._periods}")
        self._periods += 1
        self._replayed = cutoff_filter


def update_with_savepoint(
    spark: SparkSession, data_dir: str, updated_at: str = UPDATED_AT
) -> DataFrame:
    """Upgrade a streaming aggregation, preserving its state. Return the totals per account.

    The first version counts all readings. The second resumes from its totals and source offsets,
    and counts only numeric readings.
    """
    job = ReplayHarness(spark, "account_totals", data_dir)
    job.replay(until=updated_at)
    job.run("account-totals-v1")
    job.replay()
    job.run("account-totals-v2")
    return job.read("account-totals")


def update_without_state(
    spark: SparkSession,
    data_dir: str,
    stopped_at: str = STOPPED_AT,
    updated_at: str = UPDATED_AT,
) -> DataFrame:
    """Upgrade a streaming count using the default strategy. Return the counts per component.

    The second version starts with empty state at the latest offset, so it skips records logged
    during the downtime. Its counts overwrite the first version's for every component it processes.
    """
    job = ReplayHarness(spark, "component_counts", data_dir, source="live-metrics")
    job.run("component-counts-v1")
    job.replay(until=stopped_at)
    job.run("component-counts-v1")
    job.replay(until=updated_at)
    job.run("component-counts-v2")
    job.replay()
    job.run("component-counts-v2")
    return job.read("component-counts")


def reprocess_from_earliest(
    spark: SparkSession, data_dir: str, updated_at: str = UPDATED_AT
) -> DataFrame:
    """Reprocess the whole topic with a corrected statement. Return the statistics per component.

    The corrected version also parses decimal commas. It starts with empty state at the earliest
    offset, and upserts over the first version's rows.
    """
    job = ReplayHarness(spark, "value_ranges", data_dir)
    job.replay(until=updated_at)
    job.run("value-ranges-v1")
    job.replay()
    job.run("value-ranges-v2")
    return job.read("value-ranges")


class SimulatedJobFailure(RuntimeError):
    """Injected to fail a job after a sink write but before its progress is checkpointed."""


def lost_job_recovery(
    spark: SparkSession, data_dir: str, lost_at: str | None = None
) -> DataFrame:
    """Fail a job mid-batch, redeploy it, and compare its two sinks' counts per component.

    The job fails after its first write to the sink ``lost_at``, or to any sink if None. All three
    counts match if recovery neither dropped nor duplicated a reading.
    """
    job = PackagedJob(spark, "archive_and_count", data_dir, ONE_OFF)
    failure_injected = threading.Event()

    def inject_failure(sink: str) -> None:
        if lost_at in (None, sink):
            failure_injected.set()
            raise SimulatedJobFailure(f"lost after writing to {sink}")

    try:
        job.run("archive-and-count", on_write=inject_failure)
    except StreamingQueryException:
        if not failure_injected.is_set():
            raise
    job.run("archive-and-count")

    archived = platform.filter_not_null(job.read("reading-archive"), "cid").groupBy(
        "cid"
    )
    return archived.agg(
        F.count("*").alias("archived_rows"),
        F.count_distinct(*platform.RECORD_ID).alias("archived_records"),
    ).join(job.read("reading-counts"), "cid", "full")
