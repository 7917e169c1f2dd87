"""DuckDB reference queries for testing the ``delays`` reports."""

DELAYS = """(SELECT *, try_cast(systemon_ms::HUGEINT - on_ms AS BIGINT) AS delay_ms
             FROM metrics WHERE delay_ms IS NOT NULL)"""

SLOWEST_READINGS_PAGE = f"""
SELECT row_number() OVER (ORDER BY delay_ms DESC, log_partition, log_offset) AS row_no,
       log_partition, log_offset, cid, delay_ms
FROM {DELAYS} QUALIFY row_no BETWEEN 101 AND 1100
"""

WATERMARK_LATENESS_AUDIT = """
WITH lags AS (
    SELECT log_partition, greatest(0, max(on_ms) OVER earlier - on_ms) AS lag_ms
    FROM metrics WHERE on_ms IS NOT NULL
    WINDOW earlier AS (PARTITION BY log_partition ORDER BY log_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT log_partition, allowed_ms, count(*) AS readings,
       count(*) FILTER (lag_ms > allowed_ms) AS late_readings, max(lag_ms) AS max_lag_ms
FROM (SELECT *, unnest([5000, 60000, 3600000])::BIGINT AS allowed_ms FROM lags) GROUP BY ALL
"""
