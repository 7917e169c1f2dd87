"""DuckDB reference queries for testing the ``rules`` jobs."""

from sensorloom.sources.platform_sql import EVENT_ORDER, NUMERIC_READINGS, TIME_SERIES

_IS_ACTIVE = "enabled AND isfinite(threshold) AND comparison IN ('>', '>=', '<', '<=')"
_ACTIVE_RULES = f"(SELECT * FROM alert_rules WHERE {_IS_ACTIVE})"
_IS_BREACHED = """CASE comparison WHEN '>' THEN dvalue > threshold WHEN '>=' THEN dvalue >= threshold
                               WHEN '<' THEN dvalue < threshold ELSE dvalue <= threshold END"""

RULE_ALERT_JOB = f"""
SELECT rule_id, log_partition, log_offset, cid, on_ms, dvalue, threshold
FROM {NUMERIC_READINGS} JOIN {_ACTIVE_RULES} USING (cid) WHERE {_IS_BREACHED}
"""

SUSTAINED_RULE_BREACHES = f"""
WITH tested AS (
    SELECT *, {_IS_BREACHED} AS breached FROM {TIME_SERIES} JOIN {_ACTIVE_RULES} USING (cid)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY {EVENT_ORDER}) AS n,
           row_number() OVER (PARTITION BY rule_id, breached ORDER BY {EVENT_ORDER}) AS m
    FROM tested
)
SELECT rule_id, arg_min(log_partition, n) AS log_partition, arg_min(log_offset, n) AS log_offset,
       min(on_ms) AS start_ms, max(on_ms) AS end_ms, count(*) AS readings,
       min(dvalue) AS value_min, max(dvalue) AS value_max
FROM numbered WHERE breached
GROUP BY rule_id, hold_seconds, n - m
HAVING end_ms::HUGEINT - start_ms >= coalesce(hold_seconds, 0)::HUGEINT * 1000
"""

RULE_HISTORY_ALERTS = f"""
WITH history AS (
    SELECT *, 'upsert' AS action, '-infinity'::TIMESTAMP AS changed_at FROM alert_rules
    UNION ALL BY NAME FROM rule_changes WHERE action IN ('upsert', 'delete')
), versions AS (
    SELECT *, lead(changed_at, 1, 'infinity') OVER (
                  PARTITION BY rule_id ORDER BY changed_at, change_id) AS replaced_at
    FROM history
)
SELECT rule_id, log_partition, log_offset, cid, on_ms, dvalue, threshold
FROM {NUMERIC_READINGS} JOIN versions USING (cid)
WHERE log_time >= changed_at AND log_time < replaced_at
  AND action = 'upsert' AND {_IS_ACTIVE} AND {_IS_BREACHED}
"""
