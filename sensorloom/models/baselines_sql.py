"""DuckDB reference queries for testing ``baselines``."""

from sensorloom.sources.platform_sql import NUMERIC_READINGS, SPLIT_TIMESTAMP

_CLIPPING_PASS_CTES = ",".join(
    f"""pass{n + 1} AS MATERIALIZED (
            SELECT cid, dvalue, total, list_append(sizes, count(*) OVER w) AS sizes
            FROM pass{n} WINDOW w AS (PARTITION BY cid)
            QUALIFY abs(dvalue - avg(dvalue) OVER w) <= 3 * stddev_samp(dvalue) OVER w + 1e-9)"""
    for n in range(10)
)
SIGMA_CLIPPED_BASELINE = f"""
WITH pass0 AS (
    SELECT cid, dvalue, count(*) OVER (PARTITION BY cid) AS total, []::BIGINT[] AS sizes
    FROM {NUMERIC_READINGS} WHERE cid IS NOT NULL QUALIFY total >= 2
), {_CLIPPING_PASS_CTES}
SELECT cid, list_unique(list_append(sizes, count(*)))::INT - 1 AS rounds,
       count(*) AS kept, total - count(*) AS removed,
       avg(dvalue) AS clipped_mean, stddev_samp(dvalue) AS clipped_stddev
FROM pass10 GROUP BY cid, total, sizes
"""

BASELINE_ANOMALY_SCORING = f"""
WITH history AS (
    SELECT cid, dvalue, quantile_disc(dvalue, 0.5) OVER (PARTITION BY cid) AS baseline
    FROM {NUMERIC_READINGS} WHERE log_time < {SPLIT_TIMESTAMP}
), models AS (
    SELECT cid, baseline, quantile_disc(abs(dvalue - baseline), 0.5) AS spread
    FROM history GROUP BY ALL HAVING count(*) >= 10
)
SELECT log_partition, log_offset, cid, dvalue, baseline, spread,
       abs(dvalue - baseline) / nullif(spread, 0) AS score
FROM {NUMERIC_READINGS} JOIN models USING (cid) WHERE log_time >= {SPLIT_TIMESTAMP}
"""
