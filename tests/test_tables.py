"""Tests for table declaration, decoding and encoding. The malformed payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from sensorloom.sources import topics
from sensorloom.sources.platform import RECORD_SCHEMA
from sensorloom.sources.table import DeclarationError, Table, Watermark
from tests.compare import collect_sorted_rows

FIELDS = [("on", "BIGINT"), ("value", "String")]
BROKER = {
    "connector": "kafka",
    "topic": "t",
    "properties.bootstrap.servers": "broker:9092",
}
JSON = BROKER | {"format": "json"}
UPSERT = JSON | {"connector": "upsert-kafka", "key.format": "json"}


def records(spark, payloads, keys=None):
    messages = zip(keys or [None] * len(payloads), payloads, strict=True)
    rows = [
        (i, 0, datetime(2024, 1, 1), "t", key, payload)
        for i, (key, payload) in enumerate(messages)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def decode_payloads(spark, payloads, options, fields=FIELDS):
    table = Table.declare("t", fields, options)
    return [
        tuple(row)
        for row in topics.decode_records(table, records(spark, payloads)).collect()
    ]


@pytest.mark.parametrize(
    ("options", "key", "flaw"),
    [
        (JSON | {"connector": "wrong"}, [], "unknown connector"),
        (BROKER, [], "format is missing"),
        (BROKER | {"format": "morse"}, [], "unknown format"),
        (JSON | {"topic": None}, [], "topic is missing"),
        (JSON | {"properties.bootstrap.servers": None}, [], "bootstrap servers"),
        (JSON | {"scan.startup.mode": "middle"}, [], "unknown scan.startup.mode"),
        (JSON | {"scan.startup.mode": "timestamp"}, [], "timestamp-millis"),
        (BROKER | {"format": "raw"}, [], "exactly one field"),
        (UPSERT, [], "primary key"),
        (UPSERT, ["absent"], "no stored field"),
        (UPSERT | {"key.format": None}, ["on"], "key format"),
    ],
)
def test_invalid_declarations_are_rejected(options, key, flaw):
    with pytest.raises(DeclarationError, match=flaw):
        Table.declare("t", FIELDS, options, key)


def test_duplicate_field_names_are_rejected():
    with pytest.raises(DeclarationError, match="twice"):
        Table.declare("t", [*FIELDS, ("ON", "INT")], JSON)


def test_watermark_parsing():
    assert Watermark.parse("FOR `ts` AS `ts` - INTERVAL '5' SECOND") == Watermark(
        "ts", "5 second"
    )
    assert Watermark.parse("for ts as ts") == Watermark("ts", "0 second")
    with pytest.raises(DeclarationError):
        Watermark.parse("FOR ts AS other - INTERVAL '5' SECOND")


def test_lenient_json_drops_non_objects_and_nulls_invalid_fields(spark):
    payloads = [
        '{"on":1,"value":2.5}',
        '{"on":"12"}',
        '{"on":"x","value":"y"}',
        "{}",
        "{bad",
        "[]",
        None,
    ]
    rows = decode_payloads(spark, payloads, JSON | {"json.ignore-parse-errors": True})
    assert rows == [(1, "2.5"), (12, None), (None, "y"), (None, None)]


@pytest.mark.parametrize(
    ("payload", "options", "error"),
    [
        ("{bad", {}, "malformed payload in partition 0 at offset 1"),
        ('{"on":1.5}', {}, "bad field on"),
        ('{"on":null}', {"json.fail-on-missing-field": True}, "missing field value"),
    ],
)
def test_strict_json_raises_on_invalid_payload(spark, payload, options, error):
    valid_payload = '{"on":null,"value":null}'
    assert decode_payloads(spark, [valid_payload], JSON | options) == [(None, None)]
    with pytest.raises(SparkRuntimeException, match=error):
        decode_payloads(spark, [valid_payload, payload], JSON | options)


def test_decodes_csv_and_raw_payloads(spark):
    options = BROKER | {
        "format": "csv",
        "csv.field-delimiter": "|",
        "csv.ignore-parse-errors": True,
    }
    long_text = 'x"' * 40_000
    lines = [
        '1|"a|""b"""',
        "|a,\\",
        '2|"open',
        "on|value",
        "1|2|3",
        '3|"' + 'x""' * 40_000 + '"',
    ]
    assert decode_payloads(spark, lines, options) == [
        (1, 'a|"b"'),
        (None, "a,\\"),
        (3, long_text),
    ]
    assert decode_payloads(
        spark, ["{any", ""], BROKER | {"format": "raw"}, FIELDS[1:]
    ) == [
        ("{any",),
        ("",),
    ]


def test_upsert_deletes_key_only_on_tombstone(spark, tmp_path):
    log = [
        ("a", 1),
        ("b", 2),
        ("a", 3),
        ("b", None),
        ("c", None),
        ("c", 4),
        ("a", "{bad"),
    ]
    payloads = [value and f'{{"on":{value}}}' for _, value in log]
    records(spark, payloads, [f'{{"value":"{k}"}}' for k, _ in log]).write.parquet(
        f"{tmp_path}/t"
    )
    options = UPSERT | {"path": f"{tmp_path}/t", "json.ignore-parse-errors": True}
    table = Table.declare("t", FIELDS, options, ["value"])
    assert collect_sorted_rows(topics.read_table(spark, table)) == [(3, "a"), (4, "c")]


@pytest.mark.parametrize(
    ("format_name", "width"), [("json", 11), ("parquet", 11), ("csv", 8)]
)
def test_round_trip_preserves_all_types(spark, tmp_path, format_name, width):
    columns = [
        ("a.b", "VARCHAR(9) NOT NULL", 'é,"\n\\'),
        ("small", "TINYINT", -128),
        ("real", "DOUBLE", 1e-300),
        ("exact", "DECIMAL(30, 10)", Decimal("12345678901234567890.0123456789")),
        ("flag", "BOOLEAN", False),
        ("day", "DATE", date(2024, 2, 29)),
        ("time", "TIMESTAMP(3)", datetime(2024, 3, 10, 2, 30, 0, 40_000)),
        ("blob", "BYTES", b"\x00\xff"),
        ("list", "ARRAY<INT>", [1, None]),
        ("map", "MAP<STRING, DOUBLE>", {"k": 0.5}),
        ("nested", "ROW<timestamp TIMESTAMP(3), n INT>", (datetime(2024, 1, 1), 1)),
    ][:width]
    options = JSON | {"format": format_name, "path": str(tmp_path)}
    table = Table.declare("t", [column[:2] for column in columns], options)
    rows = [(None,) * width, tuple(column[2] for column in columns)]
    topics.write_rows(table, spark.createDataFrame(rows, table.stored_schema), "once")
    assert collect_sorted_rows(topics.read_table(spark, table)) == rows


@pytest.mark.parametrize(
    ("scan", "expected"),
    [
        ({}, {"startingOffsets": "earliest"}),
        ({"mode": "latest-offset"}, {"startingOffsets": "latest"}),
        (
            {
                "mode": "specific-offsets",
                "specific-offsets": "partition:0,offset:4;partition:1,offset:9",
            },
            {"startingOffsets": '{"t": {"0": 4, "1": 9}}'},
        ),
        (
            {"mode": "timestamp", "timestamp-millis": 17},
            {"startingTimestamp": "17", "startingOffsetsByTimestampStrategy": "latest"},
        ),
    ],
)
def test_kafka_connector_options(scan, expected):
    table = Table.declare(
        "t", FIELDS, JSON | {f"scan.startup.{k}": v for k, v in scan.items()}
    )
    client_options = {"kafka.bootstrap.servers": "broker:9092"}
    assert (
        topics.kafka_source_options(table)
        == client_options | {"subscribe": "t"} | expected
    )
    assert topics.kafka_sink_options(table) == client_options | {"topic": "t"}


def test_decodes_kafka_source_rows_with_metadata(spark):
    source_df = spark.sql(
        """SELECT binary(NULL) AS key, binary('{"on": 7}') AS value, 't' AS topic, 2 AS partition,
                  5L AS offset, timestamp_millis(1) AS timestamp"""
    )
    metadata = [
        ("offset", "BIGINT METADATA"),
        ("at", "TIMESTAMP(3) METADATA FROM 'timestamp'"),
    ]
    table = Table.declare(
        "t", [*FIELDS, *metadata, ("both", "AS `on` + `offset`")], JSON
    )
    rows = collect_sorted_rows(
        topics.decode_records(table, topics.from_kafka_source(source_df))
    )
    assert rows == [(7, None, 5, datetime(1970, 1, 1, 0, 0, 0, 1000), 12)]


def test_unquoted_numbers_preserve_full_precision(spark):
    tokens = [
        "1234567.123456789012",
        "1e400",
        "-1E-400",
        "0.10000000000000000001",
        "12345678.9",
    ]
    payloads = [
        f'{{"note": "say \\"7\\"", "in": {{"value": -1}}, "value": {t}}}'
        for t in tokens
    ]
    table = Table.declare("t", [("value", "STRING"), ("note", "STRING")], JSON)
    decoded_df = topics.decode_records(table, records(spark, payloads))
    assert collect_sorted_rows(decoded_df) == [
        (token, 'say "7"') for token in sorted(tokens)
    ]
