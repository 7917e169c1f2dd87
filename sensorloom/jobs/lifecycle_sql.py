"""DuckDB reference queries for testing the ``lifecycle`` jobs."""

from sensorloom.sources.platform_sql import SPLIT_TIMESTAMP, METRICS_WITH_DVALUE, number

UPDATE_WITH_SAVEPOINT = f"""
SELECT aid, count(*) AS readings, sum(dvalue) AS value_sum, max(dvalue) AS value_max
FROM {METRICS_WITH_DVALUE} WHERE aid IS NOT NULL AND (log_time < {SPLIT_TIMESTAMP} OR dvalue IS NOT NULL)
GROUP BY ALL
"""

UPDATE_WITHOUT_STATE = f"""
SELECT aid, cid, if(log_time < {SPLIT_TIMESTAMP}, 1, 2) AS last_run,
       count(*) AS readings, max(on_ms) AS newest_on_ms
FROM metrics
WHERE aid IS NOT NULL AND cid IS NOT NULL
  AND (log_time < TIMESTAMP '2024-10-27' OR log_time >= {SPLIT_TIMESTAMP})
GROUP BY aid, cid, last_run
QUALIFY last_run = max(last_run) OVER (PARTITION BY aid, cid)
"""

REPROCESS_FROM_EARLIEST = f"""
SELECT cid, count(*) AS readings, min(x) AS value_min, max(x) AS value_max, avg(x) AS value_avg
FROM (SELECT cid, {number("replace(raw_value, ',', '.')")} AS x FROM metrics)
WHERE cid IS NOT NULL AND x IS NOT NULL
GROUP BY ALL
"""

LOST_JOB_RECOVERY = """
SELECT cid, count(*) AS archived_rows, count(*) AS archived_records, count(*) AS counted_rows
FROM metrics WHERE cid IS NOT NULL GROUP BY ALL
"""
