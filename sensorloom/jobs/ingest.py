"""Ingestion and export jobs: record validation, decoding, encoding and archiving."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.declarations import COLUMN_NAMES, get_platform_table
from sensorloom.operators.rows import cached
from sensorloom.sources import platform, topics
from sensorloom.sources.platform import ARRIVAL_ORDER, COMPONENT_KEY, RECORD_ID
from sensorloom.workspace import generate_unique_path, store

__all__ = [
    "bad_record_quarantine",
    "delimited_ingest",
    "keyed_json_export",
    "sorted_archive",
]

EXPORT_PARTITIONS = 16
ARCHIVE_ORDER = (*COMPONENT_KEY, "on_ms", *RECORD_ID)


def bad_record_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw records against the declared schema, and return the result for each record.

    All results are written in a single pass. Invalid records go to the
    ``checked/quarantined=true`` partition, together with their payload.
    """
    table = get_platform_table(data_dir, "metric-records")
    records = platform.read(spark, data_dir, "metric_records")
    validated = table.value_format().inspect(
        records, "payload", table.stored_schema, "reading"
    )
    results = validated.selectExpr(
        *RECORD_ID,
        "verdict",
        "coalesce(missing_field, bad_field) AS field_name",
        "if(verdict = 'ok', NULL, payload) AS payload",
        "verdict != 'ok' AS quarantined",
    )
    output_dir = output_dir or generate_unique_path(spark, "quarantine")
    return store(results, f"{output_dir}/checked", ["quarantined"]).drop(
        "payload", "quarantined"
    )


def delimited_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded delimited lines, write the valid ones to a topic, and return its typed rows.

    Header lines and other invalid records go to the ``rejected`` table, with their payload.
    """
    output_dir = output_dir or generate_unique_path(spark, "line-ingest")
    source = get_platform_table(data_dir, "line-records")
    sink = source.with_options(
        {"path": f"{output_dir}/lines", "csv.ignore-parse-errors": False}
    )
    records = platform.read(spark, data_dir, "line_records")
    validated = source.value_format().inspect(
        records, "payload", source.stored_schema, "line"
    )
    with cached(validated.select(*records.columns, "verdict", "line")) as lines:
        store(lines.filter("verdict != 'ok'").drop("line"), f"{output_dir}/rejected")
        valid_rows = lines.filter("verdict = 'ok'").select(
            *ARRIVAL_ORDER, "topic", "line.*"
        )
        store(topics.encode_rows(sink, valid_rows, *ARRIVAL_ORDER, "topic"), sink.path)
    return topics.read_table(spark, sink)


def keyed_json_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = EXPORT_PARTITIONS,
) -> DataFrame:
    """Export readings as records with a JSON key (aid, cid) and a separate JSON value.

    Records are hash-partitioned by key into ``topic_partition=<n>`` directories. Each task writes
    its own files there, which avoids a shuffle and keeps hot keys from causing stragglers.
    """
    table = get_platform_table(data_dir, "metric-records")
    keyed_table = replace(table, primary_key=COMPONENT_KEY).with_options(
        {"key.format": "json"}
    )
    readings = platform.filter_not_null(
        platform.read(spark, data_dir, "metrics"), *COMPONENT_KEY
    )
    partitioned = (
        readings.withColumnsRenamed(
            {column: field for field, column in COLUMN_NAMES.items()}
        )
        .withColumn(
            "topic_partition", F.pmod(F.hash(*COMPONENT_KEY), F.lit(num_partitions))
        )
        .sortWithinPartitions("topic_partition")
    )
    records = topics.encode_rows(
        keyed_table, partitioned, *RECORD_ID, "topic_partition"
    )
    output_dir = output_dir or generate_unique_path(spark, "keyed-export")
    return store(records, f"{output_dir}/records", ["topic_partition"]).drop(
        "topic_partition"
    )


def sorted_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a globally sorted archive of all readings, and return their row numbers (``row_no``).

    Rows are sorted by account, component, event time and record ID, with nulls last. Files are
    range-partitioned, so a high-volume component spans many. A row number is the row count of all
    earlier files plus the row's position within its file, so no task needs more than one file.
    """
    sort_columns = [F.asc_nulls_last(name) for name in ARCHIVE_ORDER]
    metrics = platform.read(spark, data_dir, "metrics")
    output_dir = output_dir or generate_unique_path(spark, "sorted-archive")
    archive = store(metrics.orderBy(*sort_columns), f"{output_dir}/archive")
    indexed_rows = archive.selectExpr(
        *ARCHIVE_ORDER, "_metadata.file_name", "_metadata.row_index"
    )

    # Files are named part-<task>-<job>-c<count>, and task numbers follow the range partition order.
    file_numbers = (
        F.regexp_extract("file_name", pattern, 1)
        for pattern in (r"^part-(\d+)", r"c(\d+)\.")
    )
    file_window = Window.orderBy(*(number.cast("long") for number in file_numbers))
    row_counts = indexed_rows.groupBy("file_name").count()
    file_offsets = row_counts.withColumn(
        "start", F.sum("count").over(file_window) - F.col("count") + 1
    )
    # There is one file per shuffle partition, so the partition count bounds the broadcast size.
    return indexed_rows.join(F.broadcast(file_offsets), "file_name").selectExpr(
        *RECORD_ID, *COMPONENT_KEY, "on_ms", "start + row_index AS row_no"
    )
