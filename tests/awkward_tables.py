"""Small test tables covering edge cases. All IDs, payloads and corrupt values are synthetic.

The data is skewed: one component has a third of the readings, and its clock gets stuck. Timestamps
are coarse-grained, so ties and gaps of exactly one window length are common.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from sensorloom.sources.platform import SCHEMAS

Rows = list[dict]

START_MS = 1_729_728_000_000
# 02:30 in Berlin, a local time that falls in the DST gap of the test session's time zone.
MARCH_MS = 1_710_034_200_040
INVALID_TIMESTAMPS_MS = [
    None,
    0,
    -1,
    -HOUR_MS,
    -HOUR_MS - 1,
    4321,
    MARCH_MS,
    1_706_700_000_000,
    10**17,
]

EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "21,5",
        "71F",
        "-40 F",
        "3d",
        "0x1F",
        "1_0",
        "--1",
    ),
    *(
        "  7.5 ",
        "+.5",
        "5.",
        "1.2E+2",
        "-0",
        "0",
        "1",
        "2.5",
        "-2.5",
        "1.005",
        "-9999",
        "20000",
    ),
    *(
        "12\n",
        "\t3",
        "１２",
        "50 %",
        "21,5°C",
        " TRUE ",
        "false",
        "007",
        "null",
        'a,"b"\\',
        "é\n😀",
    ),
]
STATES = (
    ["running"] * 6
    + ["stopped"] * 4
    + ["fault"] * 2
    + ["idle", "Running", "fault: jam", None]
)
MALFORMED_JSON = [
    "",
    "null",
    "5",
    '"text"',
    "ping",
    "[{}]",
    '{"aid":"a',
    "{'aid':'a'}",
    '{aid:"a"}',
]
PROPERTIES = [
    *(
        "active",
        "",
        3,
        2.5,
        True,
        None,
        [],
        ["one"],
        ["one", None],
        [["x"]],
        [{"value": 1}],
        {},
    ),
    *(
        '{"value":3}',
        {"type": "Property", "value": "geprüft"},
        {"type": 5, "value": [False]},
    ),
    *(
        {"type": "Property"},
        {"value": None},
        {"value": {"value": 1}},
        {"value": 12345678.9},
    ),
]
METRIC_TYPES = [
    "energy",
    "temperature",
    "run_state",
    "alarm",
    "power",
    "temperature",
    "pm2.5",
    None,
]
TIME_ZONES = ["Europe/Berlin", "Asia/Kathmandu", "europe/berlin", "+02:00", None]


def make_uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-000000000000"


ACCOUNTS = [make_uuid(0xA0 + n) for n in range(len(TIME_ZONES))]
COMPONENTS = [(ACCOUNTS[n // 4], make_uuid(0xC0 + n)) for n in range(20)]


def at(ms: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms, microseconds=micros)


def write_tables(
    data_dir: Path, tables: Mapping[str, Rows], part_name: str = "all"
) -> str:
    """Write one Parquet part file to each table's directory and return the data directory."""
    for name, rows in tables.items():
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), path / f"_{part_name}")
        (path / f"_{part_name}").rename(path / f"{part_name}.parquet")
    return str(data_dir)


@cache
def awkward_tables() -> dict[str, Rows]:
    rng = random.Random(11)
    metrics = [_generate_reading(rng) for _ in range(2400)]
    metrics += rng.choices(metrics, k=60) + metrics[:1] * 40
    channels = _assign_log_positions(
        rng, [_generate_channel_message(rng) for _ in range(300)]
    )
    return {
        "metrics": _assign_log_positions(rng, metrics),
        "metric_records": _assign_log_positions(
            rng, [_generate_json_record(rng) for _ in range(500)]
        ),
        "line_records": _assign_log_positions(
            rng, [_generate_line_record(rng, metrics[:60]) for _ in range(250)]
        ),
        "channel_records": channels + rng.choices(channels, k=60),
        "setting_records": _assign_log_positions(
            rng, [_generate_setting_record(rng) for _ in range(260)]
        ),
        "entity_updates": _assign_log_positions(rng, _generate_entity_updates(rng)),
        "components": [_generate_component(rng, n) for n in range(len(COMPONENTS) - 1)],
        "accounts": [
            {
                "aid": aid,
                "account_name": "Same",
                "time_zone": zone,
                "tier": zone and zone[:1],
            }
            for aid, zone in zip(ACCOUNTS, TIME_ZONES, strict=True)
        ],
        "account_grants": [{"principal": "wide", "aid": aid} for aid in ACCOUNTS * 2]
        + [
            {"principal": "narrow", "aid": ACCOUNTS[0]},
            {"principal": "stale", "aid": "gone"},
        ],
        "feed_requests": [_generate_request(rng, n) for n in range(120)],
        "alert_rules": [_generate_rule(rng, n) for n in range(60)],
        "value_bands": [
            {
                "band_id": n,
                "kind": kind,
                "band_name": f"b{n}",
                "low_bound": low,
                "high_bound": high,
            }
            for n, (kind, low, high) in enumerate(
                [
                    *(
                        ("energy", None, 10.0),
                        ("energy", 5.0, 15.0),
                        ("power", 10.0, None),
                    ),
                    *((None, None, None), ("temperature", 0.0, float("nan"))),
                ]
            )
        ],
        "rule_changes": [_generate_rule_change(rng, n) for n in range(150)],
        "grant_changes": [_generate_grant_change(rng, n) for n in range(400)],
    }


def _maybe_edge_case(rng: random.Random, default, edge_cases: list, rate: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_component_key(rng: random.Random) -> tuple[str, str]:
    return COMPONENTS[
        rng.choice([0, rng.randrange(1, 5), rng.randrange(len(COMPONENTS))])
    ]


def _random_timestamp_ms(rng: random.Random) -> int:
    offset_ms = rng.randrange(0, 7 * DAY_MS, rng.choice([HOUR_MS, 6 * HOUR_MS]))
    return (
        START_MS
        + offset_ms
        + rng.choice([0, 0, 1, 5000, 2 * MINUTE_MS, 5 * MINUTE_MS, 600_000])
    )


def _assign_log_positions(rng: random.Random, rows: Rows) -> Rows:
    """Add log positions to rows. Offsets repeat across partitions and are not in log time order."""
    positions = rng.sample(range(2 * len(rows)), len(rows))
    return [
        {
            "log_partition": position % 3,
            "log_offset": position // 3 + 2**32,
            "log_time": at(_random_timestamp_ms(rng), rng.choice([0, 0, 1, 999])),
            **row,
        }
        for position, row in zip(positions, rows, strict=True)
    ]


def _generate_reading(rng: random.Random) -> dict:
    aid, cid = _random_component_key(rng)
    data_type, value = rng.choice(
        [("Number", str(rng.randrange(40) / 2))] * 3
        + [("String", rng.choice(STATES)), ("Boolean", rng.choice(["true", "false"]))]
    )
    on_ms = _maybe_edge_case(rng, _random_timestamp_ms(rng), [START_MS + DAY_MS])
    return {
        "aid": _maybe_edge_case(rng, aid, [None, "", ACCOUNTS[1], "Ω"], 0.04),
        "cid": _maybe_edge_case(rng, cid, [None, "", cid.upper(), "😀", "￿"], 0.04),
        "data_type": _maybe_edge_case(
            rng, data_type, [None, "", "float", "ByteArray"], 0.04
        ),
        "on_ms": _maybe_edge_case(rng, on_ms, INVALID_TIMESTAMPS_MS, 0.05),
        "systemon_ms": _maybe_edge_case(
            rng, on_ms + rng.choice([-1, 0, 5000, 5001]), [None, -(2**63)]
        ),
        "raw_value": _maybe_edge_case(rng, value, EDGE_CASE_VALUES),
    }


def _generate_json_record(rng: random.Random) -> dict:
    field_names = ["aid", "cid", "dataType", "on", "systemon", "value"]
    fields = dict(zip(field_names, _generate_reading(rng).values(), strict=True))
    if rng.random() < 0.3:
        edge_cases = [
            str(START_MS),
            "noon",
            2**64,
            1.5,
            12345678.9,
            0.0001,
            7,
            True,
            [1, 2],
            {"x": 1},
            None,
        ]
        fields[rng.choice([*field_names, "systemOn", "fw.rev"])] = rng.choice(
            edge_cases
        )
    if rng.random() < 0.1:
        del fields[rng.choice(field_names)]
    shuffled = dict(rng.sample(list(fields.items()), len(fields)))
    payload = json.dumps(
        shuffled, separators=(",", ":"), ensure_ascii=rng.random() < 0.5
    )
    padded_payload = " " + payload.replace(',"', ',\n "')
    return {
        "topic": "metrics",
        "payload": _maybe_edge_case(
            rng, payload, [None, "{}", padded_payload, *MALFORMED_JSON]
        ),
    }


def _generate_line_record(rng: random.Random, existing_readings: Rows) -> dict:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line = ",".join(
        map(
            format_csv_field,
            rng.choice(
                [rng.choice(existing_readings), _generate_reading(rng)]
            ).values(),
        )
    )
    edge_cases = [
        None,
        "",
        ",,,,,",
        f"{line},more",
        'a,b,c,1,2,"open',
        "a,b,c,1",
        "a,b,c,on,2,v",
        "a,b,c, 1,2,v",
    ]
    return {
        "topic": "metric-lines",
        "payload": _maybe_edge_case(rng, line, edge_cases, 0.2),
    }


def _generate_channel_message(rng: random.Random) -> dict:
    topic = ".".join(["metrics", *_random_component_key(rng)])
    return {
        "topic": _maybe_edge_case(rng, topic, ["heartbeat", "a..c", "a.b.c.d", "a.b."]),
        "payload": rng.choice(["21.5", "⚠ check", "", None, '{"cut']),
    }


def _generate_setting_record(rng: random.Random) -> dict:
    aid, cid = _random_component_key(rng)
    key = json.dumps(rng.choice([{"aid": aid, "cid": cid}, {"cid": cid, "aid": aid}]))
    invalid_keys = [
        None,
        json.dumps({"aid": aid}),
        json.dumps({"aid": aid, "cid": 5}),
        *MALFORMED_JSON,
    ]
    setting = {
        "aid": "ignored",
        "profile": rng.choice(["eco", "boost", "off", "Off", None]),
        "gain": _maybe_edge_case(
            rng, rng.randrange(1, 9) / 4, ["1.5", "NaN", "auto", True, [1], None], 0.3
        ),
        "bias": rng.choice([0, -0.25, 1e-5]),
    }
    payload = _maybe_edge_case(
        rng, json.dumps(setting), [None] * 9 + ["{}", *MALFORMED_JSON], 0.35
    )
    return {
        "topic": "settings",
        "record_key": _maybe_edge_case(rng, key, invalid_keys),
        "payload": payload,
    }


def _generate_entity_updates(rng: random.Random) -> Rows:
    """Generate a chain, a five-node cycle with a long tail, a self-reference, and an orphan."""
    parents = {n: n - 1 for n in range(36)} | {0: None, 18: 22, 33: 33, 35: 99}
    history = [
        (rng.choice([0, rng.randrange(36)]), rng.randrange(36)) for _ in range(150)
    ]
    updates = [
        (n, parent, _maybe_edge_case(rng, _random_timestamp_ms(rng), [None, 0]))
        for n, parent in history
    ]
    updates += [(n, parent, START_MS + 7 * DAY_MS) for n, parent in parents.items()] + [
        (None, 1, 5)
    ]

    def generate_document() -> str | None:
        names = rng.sample(
            ["id", "status", "status", "Status", "firmware", "pm2.5", "energy"], 5
        )
        doc_json = json.dumps({name: rng.choice(PROPERTIES) for name in names})
        return _maybe_edge_case(rng, doc_json, [None, "{}", *MALFORMED_JSON])

    return [
        {
            "entity_id": None if n is None else f"urn:{n}",
            "entity_type": "Press",
            "parent_id": None if parent is None else f"urn:{parent}",
            "on_ms": on_ms,
            "doc": generate_document(),
        }
        for n, parent, on_ms in updates
    ]


def _generate_component(rng: random.Random, index: int) -> dict:
    names = [
        None,
        " \t",
        " Kühl  raum\r\n7 ",
        "--",
        "Pump-1234567",
        "😀 A1b",
        "x 12 ",
        "٣",
    ]
    return {
        "aid": COMPONENTS[index][0],
        "cid": "silent" if index == 18 else COMPONENTS[index][1],
        "entity_id": [*["urn:0"] * 3, "urn:20", "urn:31", "urn:77", None][index % 7],
        "kind": METRIC_TYPES[index % len(METRIC_TYPES)],
        "component_name": names[index % len(names)],
        "tags": rng.choice([None, [], ["b", None, ""], ["é", "a", "a"]]),
        "site": rng.choice(
            [None, {"lat": 1.5, "lon": None}, {"lat": 0.0, "lon": 200.0}]
        ),
    }


def _generate_request(rng: random.Random, request_id: int) -> dict:
    aid, cid = _random_component_key(rng)
    edge_cases = [
        None,
        [aid],
        [aid, None],
        [aid, cid + "\n"],
        [aid.upper(), cid],
        [aid, cid, "x"],
    ]
    entries = [
        _maybe_edge_case(rng, list(_random_component_key(rng)), edge_cases)
        for _ in range(rng.randrange(4))
    ]
    return {
        "request_id": request_id,
        "connection_id": rng.choice([0, rng.randrange(40)]),
        "principal": rng.choice(["wide", "wide", "narrow", None]),
        "service": _maybe_edge_case(
            rng, "metrics", [None, "", "metrics\n", "my.metrics", "Métrics"]
        ),
        "components": _maybe_edge_case(rng, entries, [None], 0.05),
        "subscribed_at": at(_random_timestamp_ms(rng)),
        "closed_at": rng.choice([None, at(_random_timestamp_ms(rng))]),
    }


def _generate_rule(rng: random.Random, rule_id: int) -> dict:
    return {
        "rule_id": rule_id,
        "cid": _maybe_edge_case(rng, _random_component_key(rng)[1], [None]),
        "comparison": rng.choice([">", ">=", "<", "<=", "=>", None]),
        "threshold": _maybe_edge_case(
            rng, rng.choice([5.0, 0.0]), [None, float("nan"), float("inf")], 0.2
        ),
        "hold_seconds": rng.choice([None, 0, 300, 3600, -1, 2**62]),
        "enabled": _maybe_edge_case(rng, True, [False, None], 0.2),
    }


def _generate_rule_change(rng: random.Random, change_id: int) -> dict:
    return _generate_rule(rng, rng.choice([0, rng.randrange(70)])) | {
        "change_id": change_id,
        "changed_at": at(_random_timestamp_ms(rng)),
        "action": rng.choice(["upsert"] * 4 + ["delete", "Upsert", None]),
    }


def _generate_grant_change(rng: random.Random, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at(
            _maybe_edge_case(
                rng, _random_timestamp_ms(rng), [0, START_MS + DAY_MS], 0.2
            )
        ),
        "principal": rng.choice(["wide", "wide", "narrow", None]),
        "aid": _maybe_edge_case(
            rng, _random_component_key(rng)[0], [None, ACCOUNTS[0].upper()]
        ),
        "action": rng.choice(["grant"] * 6 + ["withdraw", "Withdraw", None]),
    }
