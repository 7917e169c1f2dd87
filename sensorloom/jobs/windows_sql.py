"""DuckDB reference queries that give the expected results of the ``windows`` jobs in tests."""

from sensorloom.sources.platform_sql import (
    HOUR,
    TIME_SERIES,
    SPLIT_TIMESTAMP,
    METRICS_WITH_DVALUE,
    floor_to,
    to_timestamp,
    to_local_timestamp,
)

_HAS_VALID_EVENT_TIME = f"{to_timestamp('on_ms')} IS NOT NULL"
_WATERMARK = "(SELECT max(on_ms) - 5000 FROM used)"

STREAM_TUMBLING_WINDOW = f"""
WITH used AS (SELECT *, epoch_ms({to_local_timestamp("on_ms")}) AS shown FROM {TIME_SERIES})
SELECT cid, epoch_ms({floor_to("shown", 600000)}) AS window_start,
       window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS readings,
       min(dvalue) AS value_min, max(dvalue) AS value_max, avg(dvalue) AS value_avg
FROM used WHERE epoch_ms(window_end) <= (SELECT max(shown) - 5000 FROM used)
GROUP BY ALL
"""

STREAM_HOPPING_WINDOW = f"""
WITH used AS (SELECT * FROM metrics WHERE aid IS NOT NULL AND {_HAS_VALID_EVENT_TIME})
SELECT aid, start_ms, start_ms + 3600000 AS end_ms,
       count(*) AS readings, count(DISTINCT cid) AS component_count
FROM (SELECT *, {floor_to("on_ms", 900000)} - 900000 * unnest([0, 1, 2, 3]) AS start_ms FROM used)
WHERE end_ms <= {_WATERMARK} GROUP BY ALL
"""

STREAM_CUMULATING_WINDOW = f"""
WITH used AS (SELECT * FROM metrics WHERE aid IS NOT NULL AND {_HAS_VALID_EVENT_TIME})
SELECT aid, start_ms, end_ms, count(*) AS readings,
       sum(coalesce(strlen(raw_value), 0))::BIGINT AS value_bytes
FROM (SELECT *, {floor_to("on_ms", 86400000)} AS start_ms,
             start_ms + 14400000 * unnest(range(1, 7)) AS end_ms FROM used)
WHERE on_ms < end_ms AND end_ms <= {_WATERMARK} GROUP BY ALL
"""

STREAM_WINDOW_LEADERS = f"""
WITH used AS (SELECT * FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL AND {_HAS_VALID_EVENT_TIME})
SELECT start_ms, (row_number() OVER busiest)::INT AS place, aid, cid, readings
FROM (SELECT {HOUR} AS start_ms, aid, cid, count(*) AS readings FROM used GROUP BY ALL)
WHERE start_ms + 3600000 <= {_WATERMARK}
WINDOW busiest AS (PARTITION BY start_ms ORDER BY readings DESC, aid, cid) QUALIFY place <= 10
"""

STREAM_SESSION_WINDOW = f"""
WITH used AS (
    SELECT *, on_ms - lag(on_ms) OVER (PARTITION BY cid ORDER BY on_ms) > 300000 AS opens
    FROM {METRICS_WITH_DVALUE} WHERE cid IS NOT NULL AND {_HAS_VALID_EVENT_TIME}
)
SELECT cid, min(on_ms) AS start_ms, max(on_ms) + 300000 AS end_ms,
       count(*) AS readings, max(dvalue) AS value_max
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cid ORDER BY on_ms) AS n FROM used)
GROUP BY cid, n HAVING end_ms <= {_WATERMARK}
"""

STREAM_SILENCE_ALERTS = f"""
WITH used AS (SELECT DISTINCT cid, on_ms FROM metrics WHERE cid IS NOT NULL AND {_HAS_VALID_EVENT_TIME})
SELECT cid, on_ms AS last_seen_ms, on_ms + 21600000 AS deadline_ms FROM used
QUALIFY coalesce(lead(on_ms) OVER (PARTITION BY cid ORDER BY on_ms) > deadline_ms, true)
        AND deadline_ms <= {_WATERMARK}
"""

STREAM_LATE_DATA = f"""
WITH used AS (SELECT * FROM metrics WHERE aid IS NOT NULL AND {_HAS_VALID_EVENT_TIME})
SELECT aid, {floor_to("on_ms", 600000)} AS start_ms, count(*) AS readings FROM used
WHERE start_ms + 600000 <= {_WATERMARK}
  AND (log_time >= {SPLIT_TIMESTAMP}
       AND start_ms + 600000 <= (SELECT max(on_ms) - 5000 FROM used WHERE log_time < {SPLIT_TIMESTAMP})
      ) IS NOT TRUE
GROUP BY ALL
"""
