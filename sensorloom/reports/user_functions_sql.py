"""DuckDB reference queries for testing the ``user_functions`` reports."""

from sensorloom.sources.platform_sql import (
    EVENT_ORDER,
    TIME_SERIES,
    to_timestamp,
    json_member,
    json_object,
    json_string,
    number,
    property_text,
)

USER_SCALAR_UNIT_PARSER = f"""
SELECT log_partition, log_offset, raw_value, if(m.unit = 'F', (x - 32) * 5 / 9, x) AS parsed_value
FROM (SELECT *, {number("replace(m.digits, ',', '.')")} AS x
      FROM (SELECT *, regexp_extract(raw_value, '^ *([+-]?[0-9]+(?:[.,][0-9]+)?) *(%|°C|F)? *$',
                                     ['digits', 'unit']) AS m
            FROM metrics))
"""

USER_AGGREGATE_TIME_WEIGHTED_MEAN = f"""
SELECT cid, utc_date, count(*) AS readings, coalesce(sum(held), 0)::BIGINT AS span_ms,
       sum(dvalue * held) / nullif(span_ms, 0) AS weighted_mean
FROM (SELECT *, {to_timestamp("on_ms")}::DATE AS utc_date,
             lead(on_ms) OVER (PARTITION BY cid, utc_date ORDER BY {EVENT_ORDER}) - on_ms AS held
      FROM {TIME_SERIES})
WHERE utc_date IS NOT NULL GROUP BY cid, utc_date
"""

USER_TABLE_ENTITY_PROPERTIES = f"""
SELECT log_partition, log_offset, member_name, entity_id,
       {json_string("m", "type")} AS member_type, {property_text("m")} AS member_value
FROM (SELECT *, {json_member("document", "member_name")} AS m
      FROM (SELECT *, unnest(json_keys(document)) AS member_name
            FROM (SELECT *, {json_object("doc")} AS document FROM entity_updates)))
"""
