"""DuckDB reference queries for testing the ``usage`` reports."""

from sensorloom.sources.platform_sql import HOUR, METRICS_WITH_DVALUE

COMPONENT_STATISTICS = f"""
SELECT cid, count(*) AS readings, count(dvalue) AS numeric_readings, sum(dvalue) AS value_sum,
       avg(dvalue) AS value_avg, min(dvalue) AS value_min, max(dvalue) AS value_max,
       var_samp(dvalue) AS value_variance, stddev_samp(dvalue) AS value_stddev,
       list_sort(list_distinct(list(data_type))) AS data_types
FROM {METRICS_WITH_DVALUE} WHERE cid IS NOT NULL GROUP BY cid HAVING numeric_readings >= 2
"""

DAILY_DISTINCT_ACTIVITY = """
SELECT aid, log_time::DATE AS log_date, count(*) AS records, count(DISTINCT cid) AS component_count,
       count(DISTINCT raw_value) AS distinct_values,
       count(DISTINCT (cid, on_ms, raw_value)) AS distinct_readings
FROM metrics WHERE aid IS NOT NULL GROUP BY ALL
"""

USAGE_CUBE = """
SELECT grouping(tier, data_type, log_date)::INT AS rolled_up, tier, data_type, log_date,
       count(*) AS records, count(DISTINCT cid) AS component_count,
       sum(coalesce(strlen(raw_value), 0))::BIGINT AS value_bytes
FROM (SELECT *, log_time::DATE AS log_date FROM metrics) LEFT JOIN accounts USING (aid)
GROUP BY CUBE (tier, data_type, log_date) HAVING records > 0
"""

PRINCIPAL_VISIBLE_USAGE = """
SELECT principal, count(DISTINCT aid) AS granted_accounts, count(log_offset) AS readings,
       count(DISTINCT (aid, cid)) FILTER (cid IS NOT NULL) AS component_count,
       max(on_ms) AS newest_on_ms
FROM (SELECT DISTINCT * FROM account_grants) LEFT JOIN metrics USING (aid) GROUP BY ALL
"""

BUSY_HOURS_SUBQUERY = f"""
SELECT *, avg(readings) OVER own AS usual_readings, readings / sum(readings) OVER () AS fleet_share
FROM (SELECT cid, {HOUR} AS hour_ms, count(*) AS readings
      FROM metrics WHERE cid IS NOT NULL AND on_ms IS NOT NULL GROUP BY ALL)
WINDOW own AS (PARTITION BY cid)
QUALIFY readings * count(*) OVER own > 2 * sum(readings) OVER own
"""

COMPONENT_TRAFFIC_RANK = """
SELECT *, rank() OVER own AS account_rank, dense_rank() OVER own AS account_dense_rank,
       row_number() OVER (PARTITION BY aid ORDER BY readings DESC, cid) AS account_row_no,
       rank() OVER (ORDER BY readings DESC) AS fleet_rank
FROM (SELECT aid, cid, count(*) AS readings
      FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL GROUP BY ALL)
WINDOW own AS (PARTITION BY aid ORDER BY readings DESC)
"""

APPROX_HEAVY_COMPONENTS = """
SELECT cid, count(*) AS estimated_readings, (SELECT count(cid) FROM metrics) AS total_readings
FROM metrics WHERE cid IS NOT NULL
GROUP BY cid HAVING 1000 * count(*) > (SELECT count(cid) FROM metrics)
"""
