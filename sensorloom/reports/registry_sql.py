"""DuckDB reference queries for testing the ``registry`` reports."""

from sensorloom.sources.platform_sql import (
    HOUR,
    NUMERIC_READINGS,
    TIME_SERIES,
    entity_field,
    to_local_timestamp,
)

READING_ENRICH = """
SELECT log_partition, log_offset, aid, cid, on_ms, raw_value, kind, entity_id, account_name, tier
FROM metrics JOIN components USING (aid, cid) JOIN accounts USING (aid)
"""

REGISTRY_RECONCILE = """
SELECT coalesce(c.aid, m.aid) AS aid, coalesce(c.cid, m.cid) AS cid,
       CASE WHEN c.cid IS NULL THEN 'unregistered' WHEN m.cid IS NULL THEN 'silent'
            ELSE 'active' END AS presence,
       kind, count(log_offset) AS readings, max(log_time) AS last_time
FROM components c FULL JOIN (FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL) m
  ON c.aid = m.aid AND c.cid = m.cid
GROUP BY ALL
"""

UNWATCHED_COMPONENTS = f"""
SELECT cid, aid, kind FROM components c
WHERE EXISTS (FROM {NUMERIC_READINGS} m WHERE m.cid = c.cid)
  AND NOT EXISTS (FROM alert_rules r WHERE r.cid = c.cid AND enabled)
"""

VALUE_BAND_JOIN = f"""
SELECT log_partition, log_offset, band_id, band_name, c.kind, dvalue
FROM {NUMERIC_READINGS} JOIN components c USING (cid)
LEFT JOIN (SELECT *, coalesce(low_bound, '-inf') AS low, coalesce(high_bound, 'inf') AS high
           FROM value_bands WHERE NOT isnan(low) AND NOT isnan(high)) b
  ON b.kind = c.kind AND low <= dvalue AND dvalue < high
"""

ENTITY_HOURLY_PIVOT = f"""
SELECT entity_id, {HOUR} AS hour_ms, count(*) AS readings,
       avg(dvalue) FILTER (kind = 'temperature') AS temperature,
       avg(dvalue) FILTER (kind = 'humidity') AS humidity,
       avg(dvalue) FILTER (kind = 'pressure') AS pressure,
       avg(dvalue) FILTER (kind = 'power') AS power,
       avg(dvalue) FILTER (kind = 'vibration') AS vibration
FROM {TIME_SERIES} JOIN components USING (cid)
WHERE entity_id IS NOT NULL
  AND kind IN ('temperature', 'humidity', 'pressure', 'power', 'vibration')
GROUP BY ALL
"""

ACCOUNT_LOCAL_TIME = f"""
SELECT log_partition, log_offset, on_ms, time_zone, {to_local_timestamp("on_ms", "z.name")} AS local_ts
FROM metrics LEFT JOIN accounts USING (aid) LEFT JOIN pg_timezone_names() z ON z.name = time_zone
"""

JSON_FIELD_LOOKUP = f"""
SELECT log_partition, log_offset, field_name, {entity_field("field_name")} AS field_value
FROM (SELECT *, unnest(['id', 'status']) AS field_name FROM entity_updates
      UNION
      SELECT u.*, kind FROM entity_updates u JOIN components USING (entity_id)
      WHERE kind IS NOT NULL)
"""

ENTITY_COLLECTIONS = """
WITH kinds AS (
    SELECT entity_id, list({kind: kind, n: n} ORDER BY kind) AS kind_counts
    FROM (SELECT entity_id, kind, count(*) AS n FROM components WHERE kind IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), machines AS (
    SELECT entity_id, list(cid ORDER BY cid) AS cids, first(site ORDER BY cid) AS site,
           list_sort(list_distinct(flatten(list(tags)))) AS all_tags
    FROM components WHERE entity_id IS NOT NULL GROUP BY ALL
)
SELECT entity_id, cids, all_tags, all_tags[1] AS first_tag,
       coalesce(kind_counts, []) AS kind_counts, site.lat AS first_lat, site.lon AS first_lon
FROM machines LEFT JOIN kinds USING (entity_id)
"""

COMPONENT_NAME_CLEANUP = r"""
SELECT cid, clean_name, length(clean_name)::INT AS name_length,
       string_split(clean_name, ' ')[1] AS first_word,
       lower(trim(regexp_replace(clean_name, '[^A-Za-z0-9]+', '-', 'g'), '-')) AS slug,
       repeat('0', 6 - length(digits)) || digits AS serial_no, md5(clean_name) AS name_md5
FROM (SELECT cid,
             nullif(trim(regexp_replace(component_name, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '), '')
                 AS clean_name,
             nullif(regexp_extract(clean_name, '[0-9]+$'), '') AS digits
      FROM components)
"""
