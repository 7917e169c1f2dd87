"""DuckDB reference queries for testing the ``readings`` reports."""

from sensorloom.sources.platform_sql import (
    TIME_SERIES,
    METRICS_WITH_DVALUE,
    floor_to,
    to_timestamp,
    parse_integer,
    to_local_timestamp,
)

SUSPECT_READING_FILTER = f"""
SELECT log_partition, log_offset, cid, data_type, raw_value FROM {METRICS_WITH_DVALUE}
WHERE cid IS NOT NULL
  AND (data_type IN ('Number', 'float') AND (dvalue < -50 OR dvalue > 10000)
       OR data_type = 'String' AND (starts_with(raw_value, 'fault') OR contains(raw_value, 'jam'))
       OR raw_value IS NULL AND data_type != 'ByteArray')
"""

TYPED_VALUE_CAST = f"""
SELECT log_partition, log_offset, dvalue,
       CASE WHEN dvalue IS NOT NULL THEN try_cast(bare AS DECIMAL(18, 2)) END AS decimal_value,
       {parse_integer("bare")} AS long_value,
       CASE WHEN lower(bare) IN ('true', '1') THEN true
            WHEN lower(bare) IN ('false', '0') THEN false END AS bool_value
FROM (SELECT *, trim(raw_value, ' ') AS bare FROM {METRICS_WITH_DVALUE})
"""

READING_QUALITY_FLAGS = f"""
SELECT log_partition, log_offset,
       CASE WHEN aid IS NULL OR cid IS NULL OR aid = '' OR cid = '' THEN 'no_id'
            WHEN on_ms IS NULL OR on_ms = 0 THEN 'no_time'
            WHEN raw_value IS NULL OR raw_value = '' THEN 'no_value'
            WHEN data_type = 'Number' AND dvalue IS NULL THEN 'not_numeric'
            WHEN on_ms > systemon_ms THEN 'clock_ahead'
            WHEN systemon_ms::HUGEINT - on_ms > 5000 THEN 'delayed' ELSE 'good' END AS quality,
       coalesce(nullif(on_ms, 0), systemon_ms, epoch_us(log_time) // 1000) AS best_time_ms,
       coalesce(nullif(data_type, ''), 'unknown') AS type_label
FROM {METRICS_WITH_DVALUE}
"""

CALENDAR_AND_INTERVALS = f"""
SELECT log_partition, log_offset, {to_local_timestamp("on_ms")} AS ts,
       ts - INTERVAL 5 SECONDS AS ts_minus_5s, ts + INTERVAL 1 MONTH AS month_later,
       date_trunc('hour', ts) AS hour_start, week(ts)::INT AS iso_week,
       isodow(ts)::INT AS iso_weekday, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS ts_text,
       (epoch_us(log_time) - epoch_us({to_timestamp("on_ms")})) // 1000000 AS wait_seconds
FROM metrics WHERE ts IS NOT NULL
"""

READING_MATH_FEATURES = f"""
SELECT log_partition, log_offset, abs(dvalue) AS magnitude, floor(dvalue) AS floored,
       round(dvalue) AS rounded, CASE WHEN dvalue >= 0 THEN sqrt(dvalue) END AS square_root,
       1 / nullif(dvalue, 0) AS reciprocal, 20 * log10(nullif(magnitude, 0)) AS level_db,
       sin(2 * pi() * (m + 0.5) / 1440) AS day_sin, cos(2 * pi() * (m + 0.5) / 1440) AS day_cos
FROM (SELECT *, (on_ms - {floor_to("on_ms", 86400000)}) // 60000 AS m FROM {TIME_SERIES})
"""
