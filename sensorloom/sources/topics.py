"""Readers and writers for declared tables.

A topic is stored on a Kafka broker or in Parquet files with one row per record. Both are read into
a DataFrame with ``log_offset``, ``log_partition``, ``log_time``, ``topic``, ``record_key`` and
``payload``, so downstream code is the same for either backend, in batch and streaming mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from sensorloom.functions.registry import register_built_ins
from sensorloom.functions.sql_function import quoted
from sensorloom.functions.times import millis_to_timestamp_ntz
from sensorloom.operators.changelog import DELETED, snapshot
from sensorloom.sources.platform import LOG_POSITION_SCHEMA, RECORD_SCHEMA, scan
from sensorloom.sources.startup import filter_from_offsets
from sensorloom.sources.stored import AppendTable
from sensorloom.sources.table import STATIC_CONNECTOR, Table

# Sort columns that define the order in which an upsert table's changes are applied.
CHANGE_ORDER = ("_offset", "_partition")

# In a file-backed topic, an offset's low bits hold the row number within a task and its high bits
# hold the commit number.
_ROW_BITS = 33


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read the declared columns: one row per record, or the current snapshot of an upsert table."""
    if table.is_upsert:
        changes = read_changes(spark, table)
        return snapshot(changes, table.primary_key, CHANGE_ORDER).drop(*CHANGE_ORDER)
    return decode_records(table, read_records(spark, table))


def stream_table(
    spark: SparkSession,
    table: Table,
    offsets: Mapping[int, int] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Stream an append table from its start position, or from ``offsets`` if it is file-backed."""
    if table.is_upsert:
        raise ValueError(
            f"{table.name} is an upsert table; stream it with read_changes"
        )
    records = read_records(spark, table, streaming=True, offsets=offsets)
    return apply_watermark(table, decode_records(table, records, ordered))


def apply_watermark(table: Table, df: DataFrame) -> DataFrame:
    """Apply the table's watermark to a streaming DataFrame.

    Spark only supports watermarks on time zone-aware timestamps, so the event-time column is cast
    to ``TIMESTAMP_LTZ``. This preserves its wall-clock value in a UTC session.
    """
    if not table.watermark:
        return df
    time_column = table.watermark.column
    cast_df = df.withColumn(
        time_column, F.col(quoted(time_column)).cast("timestamp_ltz")
    )
    return cast_df.withWatermark(quoted(time_column), table.watermark.delay)


def read_changes(
    spark: SparkSession, table: Table, streaming: bool = False
) -> DataFrame:
    """Read an upsert table's changelog: its columns plus ``_deleted`` and ``CHANGE_ORDER``.

    Key columns come only from the record key, and records with an incomplete key are skipped. Only
    a tombstone (null payload) counts as a delete, so a corrupt payload never deletes a row.
    """
    return decode_records(table, read_records(spark, table, streaming), ordered=True)


def read_records(
    spark: SparkSession,
    table: Table,
    streaming: bool = False,
    offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Read a table's raw records from its start position."""
    if not table.path:
        options = kafka_source_options(table)
        reader = spark.readStream if streaming else spark.read
        return from_kafka_source(reader.format("kafka").options(**options).load())
    if offsets is None:
        offsets = resolve_start_offsets(spark, table)
    return filter_from_offsets(_files(spark, table, streaming), offsets)


def resolve_start_offsets(spark: SparkSession, table: Table) -> dict[int, int]:
    """Resolve start offsets from a file-backed topic's current data. Kafka resolves its own."""
    return table.startup().resolve(_files(spark, table)) if table.path else {}


def decode_records(
    table: Table, records: DataFrame, ordered: bool = False
) -> DataFrame:
    """Decode records and add metadata and computed columns in declaration order.

    If ``ordered`` is set, each row's log position is included as the ``CHANGE_ORDER`` columns.
    """
    stored = {name: quoted(name) for name in table.stored_schema.names}
    if value_format := table.value_format():
        stored = {name: f"_value.{column}" for name, column in stored.items()}
        if table.is_upsert:
            records = table.key_format().decode(
                records, "record_key", table.key_schema, "_key"
            )
            stored |= {name: f"_key.{quoted(name)}" for name in table.primary_key}
            key_not_null = " AND ".join(
                f"{stored[name]} IS NOT NULL" for name in table.primary_key
            )
            records = records.filter(key_not_null).withColumn(
                DELETED, F.col("payload").isNull()
            )
        else:
            records = records.filter("payload IS NOT NULL")
        records = value_format.decode(records, "payload", table.stored_schema, "_value")

    exprs = dict(stored)
    for field in table.fields:
        if field.source:
            exprs[field.name] = (
                f"CAST({_log_column_name(table, field.source)} AS {field.type})"
            )
    change_exprs = {DELETED: DELETED} if table.is_upsert else {}
    if ordered:
        position = (
            _log_column_name(table, "log_offset"),
            _log_column_name(table, "log_partition"),
        )
        change_exprs |= dict(zip(CHANGE_ORDER, position, strict=True))
    df = records.selectExpr(
        *(f"{sql} AS {quoted(n)}" for n, sql in (exprs | change_exprs).items())
    )

    for field in table.fields:
        if field.expression:
            register_built_ins(df.sparkSession, field.expression)
            df = df.withColumn(field.name, F.expr(field.expression))
    return df.select(*(quoted(field.name) for field in table.fields), *change_exprs)


def encode_rows(table: Table, df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Encode each row as ``record_key`` and ``payload``, preceded by ``passthrough_columns``.

    Rows flagged ``_deleted`` become tombstones (null payload).
    """
    key_format = table.key_format()
    key = (
        key_format.encode(table.key_schema)
        if key_format
        else F.lit(None).cast("string")
    )
    payload = F.when(~_deleted(df), table.value_format().encode(table.stored_schema))
    return df.select(
        *passthrough_columns, key.alias("record_key"), payload.alias("payload")
    )


def write_rows(table: Table, df: DataFrame, token: str) -> bool:
    """Append rows or changes to a table's topic and return whether they were written.

    Writes to a file-backed topic are idempotent per token. Writes to Kafka are at-least-once.
    """
    if not table.path:
        records = encode_rows(table, df).toDF("key", "value")
        records.write.format("kafka").options(**kafka_sink_options(table)).save()
        return True

    log_table = AppendTable(df.sparkSession, table.path, _file_schema(table))
    if table.value_format():
        content_df = encode_rows(table, df)
    else:
        content_df = df.withColumn(DELETED, _deleted(df))
    row_number = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    metadata = {
        "log_offset": row_number + (log_table.next_number() << _ROW_BITS),
        "log_partition": F.spark_partition_id().cast("long"),
        "log_time": millis_to_timestamp_ntz("unix_millis(current_timestamp())"),
        "topic": F.lit(table.options.get("topic", table.name)),
    }
    output_df = content_df.withColumns(
        {_log_column_name(table, k): value for k, value in metadata.items()}
    )
    return log_table.commit(output_df, token)


def kafka_source_options(table: Table) -> dict[str, str]:
    topic = table.options["topic"]
    return {
        **_kafka_client_options(table),
        "subscribe": topic,
        **table.startup().kafka_options(topic),
    }


def kafka_sink_options(table: Table) -> dict[str, str]:
    return {**_kafka_client_options(table), "topic": table.options["topic"]}


def from_kafka_source(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the common record schema."""
    return kafka_df.selectExpr(
        "`offset` AS log_offset",
        "bigint(`partition`) AS log_partition",
        f"{millis_to_timestamp_ntz.sql('unix_millis(`timestamp`)')} AS log_time",
        "topic",
        "string(`key`) AS record_key",
        "string(`value`) AS payload",
    )


def _kafka_client_options(table: Table) -> dict[str, str]:
    return {f"kafka.{key}": value for key, value in table.client_properties().items()}


def _deleted(df: DataFrame) -> Column:
    return F.col(DELETED) if DELETED in df.columns else F.lit(False)


def _log_column_name(table: Table, column: str) -> str:
    """Return a log metadata column's name, prefixed with ``_`` if a stored field collides."""
    has_collision = not table.value_format() and column in table.stored_schema.names
    return f"_{column}" if has_collision else column


def _file_schema(table: Table) -> StructType:
    if table.value_format():
        return StructType.fromDDL(RECORD_SCHEMA)
    schema = StructType(list(table.stored_schema))
    if table.connector != STATIC_CONNECTOR:
        for field in StructType.fromDDL(f"{LOG_POSITION_SCHEMA}, topic STRING"):
            schema.add(_log_column_name(table, field.name), field.dataType)
    return schema.add(DELETED, BooleanType()) if table.is_upsert else schema


def _files(spark: SparkSession, table: Table, streaming: bool = False) -> DataFrame:
    return scan(spark, table.path, _file_schema(table), streaming)
