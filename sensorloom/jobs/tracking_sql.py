"""DuckDB reference queries for testing the ``tracking`` jobs."""

from sensorloom.sources.platform_sql import (
    EVENT_ORDER,
    NUMERIC_READINGS,
    TIME_SERIES,
    newest,
)

STREAM_FIRST_ARRIVAL_DEDUP = """
SELECT aid, cid, on_ms, raw_value, systemon_ms, log_partition, log_offset
FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL AND on_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY aid, cid, on_ms
                           ORDER BY log_time, log_partition, log_offset) = 1
"""

STREAM_TOP_COMPONENTS = f"""
SELECT aid, (row_number() OVER (PARTITION BY aid ORDER BY dvalue DESC, cid))::INT AS place,
       cid, dvalue, on_ms
FROM {newest(NUMERIC_READINGS, "aid, cid")} QUALIFY place <= 3
"""

STREAM_RUNNING_WINDOW = f"""
SELECT log_partition, log_offset, cid, row_number() OVER w AS reading_no,
       lag(dvalue) OVER w AS previous_value,
       avg(dvalue) OVER w AS running_avg, max(dvalue) OVER w AS running_max
FROM {TIME_SERIES} WINDOW w AS (PARTITION BY cid ORDER BY {EVENT_ORDER})
"""

STREAM_TRAILING_STATISTICS = f"""
SELECT log_partition, log_offset, cid, on_ms, dvalue, count(*) OVER w AS span_count,
       avg(dvalue) OVER w AS span_avg, max(dvalue) OVER w AS span_max
FROM {TIME_SERIES} WINDOW w AS (PARTITION BY cid ORDER BY on_ms RANGE 3600000 PRECEDING)
"""

STREAM_STOPPAGE_PATTERN = f"""
WITH states AS (
    SELECT *, row_number() OVER w AS n, lead(on_ms) OVER w AS down_ms,
           count(*) FILTER (raw_value = 'fault') OVER w AS faults
    FROM metrics
    WHERE data_type = 'String' AND cid IS NOT NULL AND on_ms IS NOT NULL AND raw_value IS NOT NULL
    WINDOW w AS (PARTITION BY cid ORDER BY {EVENT_ORDER})
)
SELECT log_partition, log_offset, cid, on_ms AS start_ms, down_ms, lead(on_ms) OVER up AS end_ms,
       lead(n) OVER up - n - 1 AS down_readings, lead(faults) OVER up > faults AS had_fault
FROM states WHERE raw_value NOT IN ('stopped', 'fault')
WINDOW up AS (PARTITION BY cid ORDER BY n)
QUALIFY raw_value = 'running' AND lead(raw_value) OVER up = 'running'
        AND down_readings > 0 AND end_ms::HUGEINT - start_ms <= 86400000
"""

STREAM_IDLE_STATE_EXPIRY = """
WITH used AS (
    SELECT *, log_time - INTERVAL 6 HOURS
              > lag(log_time) OVER (PARTITION BY cid ORDER BY log_time) AS fresh
    FROM metrics WHERE cid IS NOT NULL
)
SELECT cid, count(*) AS readings, min(log_time) AS since_time, max(log_time) AS last_time,
       last_time + INTERVAL 6 HOURS < (SELECT max(log_time) FROM used) AS expired
FROM (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY cid ORDER BY log_time) AS life FROM used)
GROUP BY cid, life QUALIFY life = max(life) OVER (PARTITION BY cid)
"""
