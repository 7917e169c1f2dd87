"""Reports on raw topic content and traffic, and comparisons between reading sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.declarations import COLUMN_NAMES, get_platform_table
from sensorloom.functions.documents import json_type, json_to_variant_map
from sensorloom.operators.multiset import count_occurrences, repeat_rows
from sensorloom.operators.rows import union_all
from sensorloom.sources import platform, startup
from sensorloom.sources.platform import READING_COLUMNS, RECORD_ID
from sensorloom.sources.topics import read_records, read_table

__all__ = [
    "metrics_table_scan",
    "startup_position_scan",
    "payload_schema_drift",
    "channel_inventory",
    "requested_channels_unnest",
    "sources_union",
    "sources_intersect",
    "sources_except",
]

# 2024-10-28 and 2024-10-30, at midnight UTC.
SEEK_TO_MS = 1_730_073_600_000
STARTED_AT_MS = 1_730_246_400_000


def metrics_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON topic with its declared typed, computed and metadata columns."""
    table = read_table(spark, get_platform_table(data_dir, "metric-records"))
    columns = [*RECORD_ID, "topic", "log_time", *READING_COLUMNS, "dvalue", "ts"]
    return table.withColumnsRenamed(COLUMN_NAMES).select(*columns)


def startup_position_scan(
    spark: SparkSession,
    data_dir: str,
    seek_to_ms: int = SEEK_TO_MS,
    started_at_ms: int = STARTED_AT_MS,
) -> DataFrame:
    """Return the raw topic's record count and offset range per startup mode and partition.

    The modes are the earliest offset, a timestamp, the latest offset when the reader started,
    and specific offsets, which are set to the midpoint of each partition.
    """
    table = get_platform_table(data_dir, "metric-records")
    partitions = read_records(spark, table).groupBy("log_partition")
    offset_ranges = partitions.agg(F.min("log_offset"), F.max("log_offset")).collect()
    midpoint_offsets = ";".join(
        f"partition:{n},offset:{(first + last) // 2}"
        for n, first, last in offset_ranges
    )
    startup_options = {
        "earliest": {"mode": startup.EARLIEST},
        "timestamp": {"mode": startup.TIMESTAMP, "timestamp-millis": seek_to_ms},
        "latest": {"mode": startup.LATEST, "timestamp-millis": started_at_ms},
        "offsets": (
            {"mode": startup.OFFSETS, "specific-offsets": midpoint_offsets}
            if midpoint_offsets
            else {}
        ),
    }

    def read_with_mode(mode: str) -> DataFrame:
        options = {
            f"scan.startup.{key}": value for key, value in startup_options[mode].items()
        }
        records = read_records(spark, table.with_options(options))
        return records.withColumn("start_mode", F.lit(mode))

    all_records = union_all(map(read_with_mode, startup_options))
    return all_records.groupBy("start_mode", "log_partition").agg(
        F.count("*").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types that producers send, and whether the schema has each field."""
    declared_fields = get_platform_table(data_dir, "metric-records").stored_schema.names
    return (
        platform.read(spark, data_dir, "metric_records")
        .select(
            "log_time",
            F.explode(json_to_variant_map("payload")).alias("member_name", "member"),
        )
        .groupBy("member_name", json_type("member").alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
        .withColumn("declared", F.col("member_name").isin(declared_fields))
    )


def channel_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic per channel topic after deduplicating records."""
    records = platform.read(spark, data_dir, "channel_records").select(
        "topic", *RECORD_ID, "log_time", F.octet_length("payload").alias("bytes")
    )
    topic_parts_expr = (
        r"if(topic RLIKE r'\A[^.]+\.[^.]+\.[^.]+\z', split(topic, r'\.'), NULL)"
    )
    return (
        records.distinct()
        .groupBy("topic")
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(bytes IS NULL) AS null_payloads"),
            F.expr("sum(nvl(bytes, 0)) AS payload_bytes"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
        .selectExpr(
            "topic",
            *(
                f"{topic_parts_expr}[{i}] AS {name}"
                for i, name in enumerate(["service", "aid", "cid"])
            ),
            "* EXCEPT (topic)",
        )
    )


def requested_channels_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode feed requests to one row per entry, without validation. Empty requests yield entry 0."""
    requests = platform.read(spark, data_dir, "feed_requests")
    return requests.selectExpr(
        "*", "posexplode_outer(components) AS (position, entry)"
    ).selectExpr(
        "request_id",
        "coalesce(position + 1, 0) AS entry_no",
        "get(entry, 0) AS aid",
        "get(entry, 1) AS cid",
        "concat(service, '.', get(entry, 0), '.', get(entry, 1)) AS topic",
    )


def sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the metrics table, JSON topic and uploads, and count occurrences of each reading."""
    metrics = platform.read(spark, data_dir, "metrics")
    sources = (
        metrics,
        metrics_table_scan(spark, data_dir),
        _read_uploads(spark, data_dir),
    )
    readings = union_all(source.select(*READING_COLUMNS) for source in sources)
    return readings.groupBy(*READING_COLUMNS).agg(F.count("*").alias("copies"))


def sources_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded readings also in the metrics table, as INTERSECT ALL and INTERSECT DISTINCT."""
    count_exprs = {
        "all": "least(in_left, in_right)",
        "distinct": "in_left > 0 AND in_right > 0",
    }
    return _compare_uploads_to_table(spark, data_dir, count_exprs)


def sources_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded readings missing from the metrics table, as EXCEPT ALL and EXCEPT DISTINCT."""
    count_exprs = {
        "all": "in_left - in_right",
        "distinct": "in_left > 0 AND in_right = 0",
    }
    return _compare_uploads_to_table(spark, data_dir, count_exprs)


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, get_platform_table(data_dir, "line-records")).select(
        *READING_COLUMNS
    )


def _compare_uploads_to_table(
    spark: SparkSession, data_dir: str, count_exprs: dict[str, str]
) -> DataFrame:
    """Repeat each reading per ``variant``, using that variant's SQL expression as the row count."""
    metrics = platform.read(spark, data_dir, "metrics").select(*READING_COLUMNS)
    map_entries = ", ".join(
        f"'{variant}', bigint({expr})" for variant, expr in count_exprs.items()
    )
    occurrences = count_occurrences(_read_uploads(spark, data_dir), metrics)
    variants = occurrences.selectExpr(
        f"explode(map({map_entries})) AS (variant, copies)", *READING_COLUMNS
    )
    return repeat_rows(variants, "copies")
