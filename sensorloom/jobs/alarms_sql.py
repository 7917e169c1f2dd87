"""DuckDB reference queries for testing the ``alarms`` jobs."""

from sensorloom.sources.platform_sql import NUMERIC_READINGS, to_timestamp

_BOOLEAN_READINGS = f"SELECT * FROM metrics WHERE data_type = 'Boolean' AND {to_timestamp('on_ms')} IS NOT NULL"

STREAM_ALARM_INTERVAL_JOIN = f"""
SELECT a.log_partition AS alarm_partition, a.log_offset AS alarm_offset,
       m.log_partition, m.log_offset, m.aid, a.cid AS alarm_cid, m.cid,
       a.on_ms - m.on_ms AS lead_ms, dvalue
FROM ({_BOOLEAN_READINGS} AND raw_value = 'true') a
JOIN {NUMERIC_READINGS} m ON a.aid = m.aid AND m.on_ms BETWEEN a.on_ms - 120000 AND a.on_ms + 5000
WHERE m.data_type = 'Number'
"""

STREAM_ALARM_OUTER_JOIN = f"""
SELECT a.log_partition AS alarm_partition, a.log_offset AS alarm_offset,
       c.log_partition AS clear_partition, c.log_offset AS clear_offset,
       a.cid, a.on_ms AS alarm_ms, c.on_ms - a.on_ms AS wait_ms
FROM ({_BOOLEAN_READINGS} AND raw_value = 'true' AND cid IS NOT NULL) a
LEFT JOIN ({_BOOLEAN_READINGS} AND raw_value = 'false') c
  ON a.cid = c.cid AND c.on_ms > a.on_ms AND c.on_ms <= a.on_ms + 300000
"""
