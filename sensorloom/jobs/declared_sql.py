"""DuckDB reference queries for testing the ``declared`` jobs."""

from sensorloom.jobs.rules_sql import RULE_ALERT_JOB
from sensorloom.jobs.settings_sql import UPSERT_TABLE_SNAPSHOT
from sensorloom.sources.platform_sql import (
    DECODED,
    EVENT_ORDER,
    NUMERIC_READINGS,
    READING_COLUMNS,
    SETTING_CHANGES,
    METRICS_WITH_DVALUE,
    entity_field,
    newest,
    to_local_timestamp,
)

METRICS_COPY_JOB = f"SELECT {READING_COLUMNS} FROM {DECODED}"

LATEST_READING_JOB = (
    f"SELECT {READING_COLUMNS}, dvalue, ts FROM {newest(DECODED, 'aid, cid')}"
)

ENTITY_STATE_JOB = f"""
SELECT entity_id, on_ms, entity_type, parent_id,
       {entity_field("'status'")} AS status, {entity_field("'firmware'")} AS firmware
FROM {newest("entity_updates", "entity_id")}
"""

_FANOUT_COLUMNS = "log_partition, log_offset, aid, cid, raw_value"
STATEMENT_SET_FANOUT = f"""
SELECT 'numbers' AS sink, {_FANOUT_COLUMNS} FROM {NUMERIC_READINGS}
UNION ALL SELECT 'review', {_FANOUT_COLUMNS} FROM metrics WHERE on_ms IS NULL
UNION ALL SELECT 'review', {_FANOUT_COLUMNS} FROM {METRICS_WITH_DVALUE} WHERE data_type = 'Number' AND dvalue IS NULL
UNION ALL SELECT 'latest', {_FANOUT_COLUMNS} FROM {newest("metrics", "aid, cid")}
"""

OPEN_ALERTS_JOB = f"""
SELECT aid, cid, rule_id, on_ms, dvalue, threshold
FROM {newest("metrics", "aid, cid")}
JOIN ({RULE_ALERT_JOB}) USING (log_partition, log_offset, cid, on_ms)
ANTI JOIN (FROM ({UPSERT_TABLE_SNAPSHOT}) WHERE profile = 'off') USING (aid, cid)
"""

HOURLY_TRAFFIC_JOB = f"""
SELECT aid, date_trunc('hour', ts) AS hour_start,
       count(*) AS readings, count(dvalue) AS numeric_readings
FROM {DECODED}
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(ts) - INTERVAL 5 SECONDS FROM {DECODED})
GROUP BY ALL
"""

DECLARED_SET_RUN = f"""
SELECT aid, kind, count(*) AS component_count, count(dvalue) AS numeric_count,
       avg(dvalue) AS current_avg, max(on_ms) AS newest_on_ms
FROM {newest(METRICS_WITH_DVALUE, "aid, cid")} JOIN components USING (aid, cid)
GROUP BY ALL
"""

SQL_SCRIPT_SUBMIT = f"""
SELECT log_partition, log_offset, aid, cid, dvalue, {to_local_timestamp("on_ms")} AS ts
FROM {NUMERIC_READINGS} WHERE data_type = 'Number'
"""

_METRICS_WITH_ENTITY = (
    "(SELECT m.*, entity_id FROM metrics m LEFT JOIN components USING (cid))"
)
DECLARED_TEMPORAL_JOIN = f"""
WITH states AS (FROM {_METRICS_WITH_ENTITY} WHERE data_type = 'String'),
     changes AS MATERIALIZED {SETTING_CHANGES}
SELECT m.log_partition, m.log_offset, m.raw_value, m.entity_id, s.raw_value AS machine_state,
       (SELECT arg_max_null(profile, (c.log_offset, c.log_partition)) FROM changes c
        WHERE c.aid = m.aid AND c.cid = m.cid AND epoch_us(c.log_time) <= m.on_ms::HUGEINT * 1000
       ) AS profile
FROM (FROM {_METRICS_WITH_ENTITY} WHERE data_type = 'Number' AND on_ms IS NOT NULL) m
ASOF LEFT JOIN {newest("states", "entity_id, on_ms")} s
  ON s.entity_id = m.entity_id AND m.on_ms >= s.on_ms
"""

DECLARED_FIRST_ROW_DEDUP = f"""
SELECT entity_id, {entity_field("'firmware'")} AS firmware, on_ms, entity_type,
       log_partition, log_offset
FROM entity_updates WHERE entity_id IS NOT NULL AND on_ms IS NOT NULL AND firmware IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id, firmware ORDER BY {EVENT_ORDER}) = 1
"""


def _rows_since_state_expiry_sql(keys: str) -> str:
    return f"""(
        FROM (SELECT *, lag(log_time) OVER (PARTITION BY {keys} ORDER BY log_time) AS seen
              FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL AND on_ms IS NOT NULL)
        QUALIFY log_time >= max(log_time) FILTER (seen IS NULL OR log_time > seen + INTERVAL 1 HOUR)
                            OVER (PARTITION BY {keys}))"""


DECLARED_STATE_RETENTION = f"""
SELECT aid, cid, on_ms, raw_value, readings, component_count, since_time
FROM {newest(_rows_since_state_expiry_sql("aid, cid"), "aid, cid")}
JOIN (SELECT aid, count(*) AS readings, count(DISTINCT cid) AS component_count,
             min(log_time) AS since_time
      FROM {_rows_since_state_expiry_sql("aid")} GROUP BY ALL) USING (aid)
"""

DECLARED_WINDOW_DISTINCT = """
SELECT pieces[1] AS service, date_trunc('hour', log_time) AS window_start, count(*) AS captured,
       count(DISTINCT pieces[2]) AS account_count, count(DISTINCT topic) AS channel_count,
       count(DISTINCT payload) AS distinct_payloads
FROM (SELECT *, CASE WHEN regexp_full_match(topic, '[^.]+[.][^.]+[.][^.]+')
                     THEN split(topic, '.') END AS pieces
      FROM channel_records)
WHERE window_start + INTERVAL 1 HOUR
      <= (SELECT max(log_time) - INTERVAL 5 SECONDS FROM channel_records)
GROUP BY ALL
"""

DECLARED_RUNNING_AGGREGATES = f"""
SELECT log_partition, log_offset, aid,
       sum(coalesce(strlen(raw_value), 0)) OVER (PARTITION BY aid ORDER BY on_ms)::BIGINT
         AS total_bytes,
       count(*) OVER (PARTITION BY aid ORDER BY on_ms RANGE 60000 PRECEDING) AS minute_readings,
       avg(systemon_ms::HUGEINT - on_ms)
         OVER (PARTITION BY aid ORDER BY {EVENT_ORDER} ROWS 99 PRECEDING) AS delay_avg
FROM metrics WHERE aid IS NOT NULL AND on_ms IS NOT NULL
"""

SENSOR_DROPOUT_JOB = f"""
SELECT log_partition, log_offset, cid, on_ms AS start_ms, lead(on_ms) OVER w AS end_ms,
       lead(n) OVER w - n - 1 AS bad_readings, dvalue AS value_before,
       lead(dvalue) OVER w AS value_after
FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY {EVENT_ORDER}) AS n
      FROM {METRICS_WITH_DVALUE} WHERE data_type = 'Number' AND cid IS NOT NULL AND on_ms IS NOT NULL)
WHERE dvalue IS NOT NULL
WINDOW w AS (PARTITION BY cid ORDER BY n)
QUALIFY bad_readings > 0 AND end_ms::HUGEINT - start_ms <= 86400000
"""

ENTITY_LINK_CHECK_JOB = f"""
WITH entities AS ({ENTITY_STATE_JOB})
SELECT c.entity_id, c.parent_id, p.entity_id IS NOT NULL AS parent_known, p.status AS parent_status
FROM entities c LEFT JOIN entities p ON p.entity_id = c.parent_id
WHERE c.parent_id IS NOT NULL AND p.status IS DISTINCT FROM 'active'
"""
