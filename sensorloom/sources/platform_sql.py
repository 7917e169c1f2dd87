"""DuckDB SQL fragments for querying the platform tables.

The ``*_sql`` modules contain single-node reference queries for the corresponding jobs and reports.
Tests compare the results of the two. This SQL is never run in production.
"""

EVENT_ORDER = "on_ms, log_time, log_partition, log_offset"
NEWEST_FIRST = "on_ms DESC, log_time DESC, log_partition DESC, log_offset DESC"
READING_COLUMNS = "aid, cid, data_type, on_ms, systemon_ms, raw_value"
SPLIT_TIMESTAMP = "TIMESTAMP '2024-10-28'"


def number(text: str) -> str:
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND isfinite({value}) THEN {value} END"


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def floor_to(ms: str, step: int) -> str:
    return f"({ms} - ({ms} % {step} + {step}) % {step})"


def to_timestamp(ms: str) -> str:
    return f"epoch_ms(CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN {ms} END)"


def to_local_timestamp(ms: str, time_zone: str = "'Europe/Berlin'") -> str:
    return f"timezone({time_zone}, timezone('UTC', {to_timestamp(ms)}))"


def json_object(text: str) -> str:
    document = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({document}) = 'OBJECT' THEN {document} END"


def json_string(document: str, name: str) -> str:
    return f"CASE WHEN json_type({document}, '{name}') = 'VARCHAR' THEN {document} ->> '{name}' END"


def json_member(document: str, name: str) -> str:
    return f"json_extract({document}, '/' || replace(replace({name}, '~', '~0'), '/', '~1'))"


def property_text(field_sql: str) -> str:
    value = (
        f"if(json_type({field_sql}) = 'OBJECT', ({field_sql} -> 'value'), {field_sql})"
    )
    element = f"(CASE WHEN json_array_length({value}) = 1 THEN ({value} -> 0) ELSE {value} END)"
    return f"CASE WHEN json_type({element}) NOT IN ('OBJECT', 'ARRAY') THEN {element} ->> '$' END"


def entity_field(name: str) -> str:
    return property_text(json_member(json_object("doc"), name))


def newest(relation: str, keys: str) -> str:
    not_null_condition = " AND ".join(
        f"{key} IS NOT NULL" for key in [*keys.split(", "), "on_ms"]
    )
    return f"""(SELECT * FROM {relation} WHERE {not_null_condition}
                QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST}) = 1)"""


HOUR = floor_to("on_ms", 3600000)

METRICS_WITH_DVALUE = f"(SELECT *, {number('raw_value')} AS dvalue FROM metrics)"
NUMERIC_READINGS = f"(SELECT * FROM {METRICS_WITH_DVALUE} WHERE dvalue IS NOT NULL)"
TIME_SERIES = (
    f"(SELECT * FROM {NUMERIC_READINGS} WHERE cid IS NOT NULL AND on_ms IS NOT NULL)"
)

DOCUMENTS = f"(SELECT *, {json_object('payload')} AS document FROM metric_records)"
DECODED = f"""(
    SELECT *, {number("raw_value")} AS dvalue, {to_local_timestamp("on_ms")} AS ts
    FROM (SELECT log_partition, log_offset, topic, log_time,
                 document ->> 'aid' AS aid, document ->> 'cid' AS cid,
                 document ->> 'dataType' AS data_type,
                 {parse_integer("(document ->> 'on')")} AS on_ms,
                 {parse_integer("(document ->> 'systemon')")} AS systemon_ms,
                 document ->> 'value' AS raw_value
          FROM {DOCUMENTS} WHERE document IS NOT NULL))"""

_CSV_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 6) + "$"
LINES = f"""(
    SELECT log_partition, log_offset, f[1] AS aid, f[2] AS cid, f[3] AS data_type,
           {parse_integer("f[4]")} AS on_ms, {parse_integer("f[5]")} AS systemon_ms, f[6] AS raw_value
    FROM (SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
                     FOR x IN [m.a, m.b, m.c, m.d, m.e, m.f]] AS f
          FROM (SELECT *, regexp_extract(payload, '{_CSV_LINE_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f']) AS m
                FROM line_records WHERE regexp_matches(payload, '{_CSV_LINE_PATTERN}')))
    WHERE (f[4] IS NULL) = (on_ms IS NULL) AND (f[5] IS NULL) = (systemon_ms IS NULL))"""

SETTING_CHANGES = f"""(
    SELECT log_partition, log_offset, log_time,
           {json_string("ids", "aid")} AS aid, {json_string("ids", "cid")} AS cid,
           payload IS NULL AS deleted, document ->> 'profile' AS profile,
           {number("(document ->> 'gain')")} AS gain, {number("(document ->> 'bias')")} AS bias
    FROM (SELECT *, {json_object("record_key")} AS ids, {json_object("payload")} AS document
          FROM setting_records)
    WHERE aid IS NOT NULL AND cid IS NOT NULL AND (deleted OR document IS NOT NULL))"""
