"""DuckDB reference queries for testing the ``topics`` reports."""

from sensorloom.sources.platform_sql import (
    DECODED,
    DOCUMENTS,
    LINES,
    READING_COLUMNS,
    SPLIT_TIMESTAMP,
    json_member,
)

METRICS_TABLE_SCAN = f"SELECT * FROM {DECODED}"

STARTUP_POSITION_SCAN = f"""
WITH starts AS (
    UNPIVOT (
        SELECT log_partition, min(log_offset) AS earliest,
               min(log_offset) FILTER (log_time >= {SPLIT_TIMESTAMP}) AS "timestamp",
               coalesce(max(log_offset) FILTER (log_time < TIMESTAMP '2024-10-30') + 1, earliest)
                   AS latest,
               ((min(log_offset)::HUGEINT + max(log_offset)) >> 1)::BIGINT AS offsets
        FROM metric_records GROUP BY log_partition
    ) ON COLUMNS(* EXCLUDE log_partition) INTO NAME start_mode VALUE start_offset
)
SELECT start_mode, log_partition, count(*) AS records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM metric_records JOIN starts USING (log_partition) WHERE log_offset >= start_offset GROUP BY ALL
"""

PAYLOAD_SCHEMA_DRIFT = f"""
SELECT member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(log_time) AS first_time, max(log_time) AS last_time,
       member_name IN ('aid', 'value', 'on', 'cid', 'systemon', 'dataType') AS declared
FROM (SELECT *, json_type({json_member("document", "member_name")}) AS kind
      FROM (SELECT *, unnest(json_keys(document)) AS member_name FROM {DOCUMENTS}))
GROUP BY ALL
"""

CHANNEL_INVENTORY = """
SELECT topic, parts[1] AS service, parts[2] AS aid, parts[3] AS cid, count(*) AS records,
       count(*) - count(payload) AS null_payloads,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
       min(log_time) AS first_time, max(log_time) AS last_time
FROM (SELECT DISTINCT *, string_split(topic, '.') AS pieces,
             if(len(pieces) = 3 AND NOT list_contains(pieces, ''), pieces, NULL) AS parts
      FROM channel_records)
GROUP BY ALL
"""

REQUESTED_CHANNELS_UNNEST = """
SELECT request_id, n::INT AS entry_no, components[n][1] AS aid, components[n][2] AS cid,
       service || '.' || aid || '.' || cid AS topic
FROM (SELECT *, unnest(if(len(components) > 0, generate_series(1, len(components)), [0])) AS n
      FROM feed_requests)
"""

_UPLOADED = f"SELECT {READING_COLUMNS} FROM {LINES}"
_STORED = f"SELECT {READING_COLUMNS} FROM metrics"

SOURCES_UNION = f"""
SELECT *, count(*) AS copies
FROM ({_STORED} UNION ALL {_UPLOADED} UNION ALL SELECT {READING_COLUMNS} FROM {DECODED}) GROUP BY ALL
"""

SOURCES_INTERSECT = f"""
SELECT 'all' AS variant, * FROM ({_UPLOADED} INTERSECT ALL {_STORED})
UNION ALL SELECT 'distinct', * FROM ({_UPLOADED} INTERSECT {_STORED})
"""

SOURCES_EXCEPT = f"""
SELECT 'all' AS variant, * FROM ({_UPLOADED} EXCEPT ALL {_STORED})
UNION ALL SELECT 'distinct', * FROM ({_UPLOADED} EXCEPT {_STORED})
"""
