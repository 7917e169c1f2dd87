"""DuckDB reference queries for testing the ``entities`` jobs."""

from sensorloom.sources.platform_sql import TIME_SERIES, entity_field, newest

ENTITY_VERSION_HISTORY = f"""
SELECT entity_id, on_ms AS valid_from_ms, lead(on_ms) OVER w AS valid_to_ms,
       row_number() OVER w AS version_no, parent_id, {entity_field("'status'")} AS status
FROM {newest("entity_updates", "entity_id, on_ms")}
WINDOW w AS (PARTITION BY entity_id ORDER BY on_ms)
"""

STREAM_ENTITY_ASOF = f"""
SELECT log_partition, log_offset, on_ms, c.entity_id, valid_from_ms AS version_ms, status
FROM metrics JOIN components c USING (cid)
JOIN ({ENTITY_VERSION_HISTORY}) h
  ON c.entity_id = h.entity_id AND on_ms >= valid_from_ms AND (on_ms >= valid_to_ms) IS NOT TRUE
"""

ENTITY_UPDATE_INTERVAL_JOIN = f"""
SELECT u.log_partition, u.log_offset, cid, entity_id, u.on_ms AS update_ms,
       count(*) FILTER (m.on_ms < u.on_ms) AS before_count,
       avg(dvalue) FILTER (m.on_ms < u.on_ms) AS before_avg,
       count(*) FILTER (m.on_ms >= u.on_ms) AS after_count,
       avg(dvalue) FILTER (m.on_ms >= u.on_ms) AS after_avg
FROM entity_updates u JOIN components USING (entity_id) JOIN {TIME_SERIES} m USING (cid)
WHERE abs(m.on_ms::HUGEINT - u.on_ms) <= 3600000
GROUP BY ALL
"""
