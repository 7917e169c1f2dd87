"""DuckDB reference queries for testing the ``sequences`` reports."""

from sensorloom.sources.platform_sql import (
    EVENT_ORDER,
    NEWEST_FIRST,
    TIME_SERIES,
    floor_to,
    to_local_timestamp,
)

_IN_ORDER = f"WINDOW w AS (PARTITION BY cid ORDER BY {EVENT_ORDER})"
_LOCAL_DATE = f"{to_local_timestamp('on_ms')}::DATE AS local_date"

FIRST_READING_PER_DAY = f"""
SELECT aid, cid, {_LOCAL_DATE}, on_ms, raw_value, log_partition, log_offset
FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL AND local_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY aid, cid, local_date ORDER BY {EVENT_ORDER}) = 1
"""

TOP_READINGS_PER_COMPONENT = f"""
SELECT cid, (row_number() OVER highest)::INT AS place, dvalue, on_ms, log_partition, log_offset
FROM {TIME_SERIES} WINDOW highest AS (PARTITION BY cid ORDER BY dvalue DESC, {EVENT_ORDER})
QUALIFY place <= 3
"""

READING_DELTAS = f"""
SELECT log_partition, log_offset, cid, dvalue, lag(dvalue) OVER w AS previous_value,
       lead(dvalue) OVER w AS next_value, on_ms - lag(on_ms) OVER w AS gap_ms,
       (dvalue - previous_value) * 1000 / nullif(gap_ms, 0) AS rate_per_second,
       first_value(dvalue) OVER w AS opening_value,
       last_value(dvalue) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closing_value
FROM {TIME_SERIES} {_IN_ORDER}
"""

MOVING_AGGREGATES = f"""
SELECT log_partition, log_offset, cid, avg(dvalue) OVER (w ROWS 9 PRECEDING) AS last10_avg,
       count(*) OVER h AS hour_count, avg(dvalue) OVER h AS hour_avg, max(dvalue) OVER h AS hour_max
FROM {TIME_SERIES} {_IN_ORDER}, h AS (PARTITION BY cid ORDER BY on_ms RANGE 3600000 PRECEDING)
"""

RISING_SEQUENCE_DETECT = f"""
SELECT log_partition, log_offset, cid, on_ms AS start_ms, lead(on_ms, 3) OVER w AS end_ms,
       dvalue AS start_value, lead(dvalue, 3) OVER w AS end_value
FROM {TIME_SERIES} {_IN_ORDER}
QUALIFY dvalue < lead(dvalue) OVER w AND lead(dvalue) OVER w < lead(dvalue, 2) OVER w
        AND lead(dvalue, 2) OVER w < end_value AND end_ms - start_ms <= 600000
"""

RESAMPLE_FORWARD_FILL = f"""
SELECT cid, grid_ms, dvalue, grid_ms - on_ms AS age_ms
FROM (SELECT *, {floor_to("on_ms", 900000)} + 900000 * unnest(range(5)) AS grid_ms FROM {TIME_SERIES})
WHERE age_ms BETWEEN 0 AND 3599999
QUALIFY row_number() OVER (PARTITION BY cid, grid_ms ORDER BY {NEWEST_FIRST}) = 1
"""

COUNTER_CONSUMPTION = f"""
SELECT cid, local_date, count(*) AS step_count, count(*) FILTER (dvalue < earlier) AS resets,
       sum(if(dvalue < earlier, dvalue, dvalue - earlier)) AS consumed
FROM (SELECT cid, dvalue, {_LOCAL_DATE}, lag(dvalue) OVER w AS earlier
      FROM {TIME_SERIES} JOIN components USING (cid)
      WHERE kind = 'energy' AND dvalue >= 0 AND local_date IS NOT NULL {_IN_ORDER})
WHERE earlier IS NOT NULL GROUP BY ALL
"""

MACHINE_STATE_EPISODES = f"""
WITH states AS (
    SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY cid) AS total,
           raw_value IS DISTINCT FROM lag(raw_value) OVER w AS opens
    FROM metrics
    WHERE data_type = 'String' AND cid IS NOT NULL AND on_ms IS NOT NULL AND raw_value IS NOT NULL
    {_IN_ORDER}
)
SELECT cid, row_number() OVER e AS episode_no, raw_value AS machine_state,
       coalesce(lead(n) OVER e, total + 1) - n AS readings,
       on_ms AS start_ms, lead(on_ms) OVER e - on_ms AS duration_ms
FROM states WHERE opens WINDOW e AS (PARTITION BY cid ORDER BY n)
"""
