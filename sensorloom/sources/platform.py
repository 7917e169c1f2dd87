"""Platform tables, stored as ``<name>.parquet`` files or directories in one data directory.

Accounts (``aid``) own components (``cid``), which are attached to entities and emit readings.
Tables ingested from a topic start with the log position columns of each record.
"""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorloom.functions.numbers import finite_double
from sensorloom.operators.rows import with_non_null_column
from sensorloom.workspace import Folder

# The platform's calendar time zone, as a SQL literal.
DEFAULT_TIME_ZONE = "'Europe/Berlin'"

# On-disk input bytes per aggregation task. The data is about 20 times larger in memory.
TASK_BYTES_SETTING = "spark.sensorloom.aggregate.taskBytes"
DEFAULT_TASK_BYTES = 16 << 20

RECORD_ID = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("log_time", *RECORD_ID)
EVENT_ORDER = ("on_ms", *ARRIVAL_ORDER)
COMPONENT_KEY = ("aid", "cid")
READING_COLUMNS = ("aid", "cid", "data_type", "on_ms", "systemon_ms", "raw_value")

LOG_POSITION_SCHEMA = "log_offset BIGINT, log_partition BIGINT, log_time TIMESTAMP_NTZ"
RECORD_SCHEMA = (
    f"{LOG_POSITION_SCHEMA}, topic STRING, record_key STRING, payload STRING"
)

SCHEMAS = {
    "metrics": f"""{LOG_POSITION_SCHEMA}, aid STRING, cid STRING, data_type STRING, on_ms BIGINT,
        systemon_ms BIGINT, raw_value STRING""",
    "metric_records": RECORD_SCHEMA,
    "line_records": RECORD_SCHEMA,
    "channel_records": RECORD_SCHEMA,
    "setting_records": RECORD_SCHEMA,
    "entity_updates": f"""{LOG_POSITION_SCHEMA}, entity_id STRING, entity_type STRING, parent_id STRING,
        on_ms BIGINT, doc STRING""",
    "components": """cid STRING, aid STRING, entity_id STRING, kind STRING, component_name STRING,
        tags ARRAY<STRING>, site STRUCT<lat: DOUBLE, lon: DOUBLE>, registered_at TIMESTAMP_NTZ""",
    "accounts": "aid STRING, account_name STRING, time_zone STRING, tier STRING",
    "account_grants": "principal STRING, aid STRING",
    "feed_requests": """request_id BIGINT, connection_id BIGINT, principal STRING, service STRING,
        components ARRAY<ARRAY<STRING>>, subscribed_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ""",
    "alert_rules": """rule_id BIGINT, cid STRING, comparison STRING, threshold DOUBLE,
        hold_seconds BIGINT, enabled BOOLEAN""",
    "value_bands": """band_id BIGINT, kind STRING, band_name STRING, low_bound DOUBLE,
        high_bound DOUBLE""",
    "rule_changes": """change_id BIGINT, changed_at TIMESTAMP_NTZ, rule_id BIGINT, action STRING,
        cid STRING, comparison STRING, threshold DOUBLE, hold_seconds BIGINT, enabled BOOLEAN""",
    "grant_changes": """change_id BIGINT, changed_at TIMESTAMP_NTZ, principal STRING, aid STRING,
        action STRING""",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return scan(spark, f"{data_dir}/{table}.parquet", SCHEMAS[table], streaming=False)


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return scan(spark, f"{data_dir}/{table}.parquet", SCHEMAS[table], streaming=True)


def estimate_task_count(spark: SparkSession, data_dir: str, table: str) -> int:
    """Estimate the number of tasks needed to aggregate a table with roughly one group per row."""
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return math.ceil(
        Folder(spark, data_dir).matching_size(f"{table}.parquet") / task_bytes
    )


def version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a digest that changes when a file in these tables is added, removed or rewritten."""
    listings = (
        Folder(spark, f"{data_dir}/{table}.parquet").listing() for table in tables
    )
    return hashlib.sha256("".join(listings).encode()).hexdigest()[:32]


def scan(
    spark: SparkSession, path: str, schema: StructType | str, streaming: bool
) -> DataFrame:
    """Read a Parquet file or directory. Streaming reads also pick up files added later.

    Each micro-batch reads all available files. Files are not ordered by time, so limiting the batch
    size would advance the watermark partway through a backlog and make the remaining records late.
    """
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    # The streaming file source accepts a single file only as a glob pattern.
    pattern = (
        re.sub(r"([^/]+)$", r"{\1}", path) if Folder(spark, path).is_file() else path
    )
    return spark.readStream.schema(schema).parquet(pattern)


def with_dvalue(metrics_df: DataFrame) -> DataFrame:
    """Add ``dvalue``: the reading parsed as a finite double, or null."""
    return metrics_df.withColumn("dvalue", finite_double("raw_value"))


def filter_numeric(metrics_df: DataFrame) -> DataFrame:
    """Keep the readings that are finite numbers, and add the parsed value as ``dvalue``."""
    return with_non_null_column(metrics_df, "dvalue", finite_double("raw_value"))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Supports predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def to_time_series(metrics_df: DataFrame) -> DataFrame:
    """Return the numeric readings that have a component ID and an event time."""
    return filter_numeric(filter_not_null(metrics_df, "cid", "on_ms")).select(
        "cid", *EVENT_ORDER, "dvalue"
    )
