"""DuckDB reference queries for testing ``trends``."""

from sensorloom.sources.platform_sql import HOUR, TIME_SERIES

DRIFT_TREND_FIT = f"""
SELECT cid, count(*) AS readings,
       if(abs(regr_slope(dvalue, x)) < 1e-9, 0, regr_slope(dvalue, x)) AS slope_per_day,
       regr_intercept(dvalue, x) AS fitted_last
FROM (SELECT *, (on_ms - max(on_ms) OVER (PARTITION BY cid)) / 86400000 AS x FROM {TIME_SERIES}
      WHERE abs(on_ms::HUGEINT * 1000 - epoch_us(log_time)) <= 7 * 86400000000)
GROUP BY cid HAVING max(on_ms) - min(on_ms) >= 86400000
"""

HOURLY_MEANS = (
    f"(SELECT cid, {HOUR} AS hour_ms, avg(dvalue) AS x FROM {TIME_SERIES} GROUP BY ALL)"
)

SENSOR_PAIR_CORRELATION = f"""
WITH means AS (FROM {HOURLY_MEANS} JOIN components USING (cid))
SELECT a.cid AS cid_a, b.cid AS cid_b, entity_id, count(*) AS shared_hours,
       CASE WHEN least(max(a.x) - min(a.x), max(b.x) - min(b.x)) < 1e-9 THEN NULL
            WHEN abs(corr(a.x, b.x)) < 1e-9 THEN 0 ELSE corr(a.x, b.x) END AS correlation
FROM means a JOIN means b USING (entity_id, hour_ms) WHERE a.cid < b.cid
GROUP BY ALL HAVING shared_hours >= 12
"""
