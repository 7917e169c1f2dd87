"""DuckDB reference queries for testing the ``rollups`` jobs."""

from sensorloom.sources.platform_sql import DECODED, HOUR, TIME_SERIES, SPLIT_TIMESTAMP

METRICS_AGGREGATOR_JOB = f"""
SELECT aid, cid, grain, date_trunc(grain, ts) AS period_start, count(*) AS readings,
       min(dvalue) AS value_min, max(dvalue) AS value_max,
       sum(dvalue) AS value_sum, avg(dvalue) AS value_avg
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {DECODED})
WHERE aid IS NOT NULL AND cid IS NOT NULL AND ts IS NOT NULL AND dvalue IS NOT NULL
GROUP BY ALL
"""

ROLLUP_BACKFILL_MERGE = f"""
SELECT cid, {HOUR} AS hour_ms, count(*) AS readings,
       sum(dvalue) AS value_sum, min(dvalue) AS value_min, max(dvalue) AS value_max,
       CASE WHEN max(log_time) < {SPLIT_TIMESTAMP} THEN 'kept'
            WHEN min(log_time) >= {SPLIT_TIMESTAMP} THEN 'inserted' ELSE 'updated' END AS outcome
FROM {TIME_SERIES} GROUP BY ALL
"""
