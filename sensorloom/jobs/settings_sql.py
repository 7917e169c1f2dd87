"""DuckDB reference queries for testing the ``settings`` jobs."""

from sensorloom.sources.platform_sql import NUMERIC_READINGS, SETTING_CHANGES, newest

_ORDER_BY_LATEST = "ORDER BY log_offset DESC, log_partition DESC"
_KEY_WINDOW = "(PARTITION BY aid, cid ORDER BY log_offset, log_partition)"

UPSERT_TABLE_SNAPSHOT = f"""
SELECT aid, cid, profile, gain, bias, log_offset FROM {SETTING_CHANGES}
QUALIFY row_number() OVER (PARTITION BY aid, cid {_ORDER_BY_LATEST}) = 1 AND NOT deleted
"""

UPSERT_CHANGELOG = f"""
WITH paired AS (
    SELECT *, coalesce(lag(NOT deleted) OVER {_KEY_WINDOW}, false) AS existed,
           lag({{profile: profile, gain: gain, bias: bias}}) OVER {_KEY_WINDOW} AS was
    FROM {SETTING_CHANGES}
)
SELECT log_partition, log_offset, if(existed, 'update_after', 'insert') AS change,
       aid, cid, profile, gain, bias
FROM paired WHERE NOT deleted
UNION ALL
SELECT log_partition, log_offset, if(deleted, 'delete', 'update_before'), aid, cid, was.*
FROM paired WHERE existed
"""

UPSERT_MERGE_JOB = f"""
SELECT load_date, aid, cid, profile, gain, bias
FROM (SELECT DISTINCT log_time::DATE AS load_date FROM setting_records)
JOIN {SETTING_CHANGES} ON log_time::DATE <= load_date
QUALIFY row_number() OVER (PARTITION BY load_date, aid, cid {_ORDER_BY_LATEST}) = 1 AND NOT deleted
"""

UPSERT_FILTER_SINK = f"""
SELECT log_partition, log_offset, aid, cid, NOT kept AS deleted, if(kept, profile, NULL) AS profile,
       if(kept, gain, NULL) AS gain, if(kept, bias, NULL) AS bias
FROM (SELECT *, coalesce(profile != 'off', false) AS kept FROM {SETTING_CHANGES})
QUALIFY kept OR lag(kept) OVER {_KEY_WINDOW}
"""

STREAM_UPSERT_AGGREGATE = f"""
SELECT aid, profile, count(*) AS component_count, avg(gain) AS gain_avg, max(gain) AS gain_max
FROM ({UPSERT_TABLE_SNAPSHOT}) GROUP BY ALL
"""

STREAM_UPSERT_JOIN = f"""
SELECT aid, cid, on_ms, dvalue, profile, gain, bias
FROM {newest(NUMERIC_READINGS, "aid, cid")} JOIN ({UPSERT_TABLE_SNAPSHOT}) USING (aid, cid)
"""

CALIBRATED_READINGS_ASOF = f"""
SELECT r.log_partition, r.log_offset, dvalue, if(deleted, NULL, s.log_offset) AS setting_offset,
       dvalue * coalesce(gain, 1) + coalesce(bias, 0) AS calibrated
FROM {NUMERIC_READINGS} r LEFT JOIN {SETTING_CHANGES} s
  ON r.aid = s.aid AND r.cid = s.cid AND epoch_us(s.log_time) <= on_ms::HUGEINT * 1000
WHERE on_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.log_partition, r.log_offset
                           ORDER BY s.log_offset DESC, s.log_partition DESC) = 1
"""

STREAM_CALIBRATED_READINGS = CALIBRATED_READINGS_ASOF
