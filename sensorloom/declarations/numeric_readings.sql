-- Continuously inserts the numeric readings of the metrics topic into a typed table.

SET 'pipeline.name' = 'numeric-readings';

CREATE TABLE metrics (
  aid STRING,
  cid STRING,
  data_type STRING,
  on_ms BIGINT,
  raw_value STRING,
  log_partition BIGINT METADATA FROM 'partition' VIRTUAL,
  log_offset BIGINT METADATA FROM 'offset' VIRTUAL,
  dvalue AS finite_double(raw_value),
  ts AS EPOCH2SQL(on_ms, 'Europe/Berlin')
) WITH (
  'connector' = 'kafka',
  'topic' = 'metrics',
  'path' = '${data}/metrics.parquet',
  'format' = 'parquet',
  'scan.startup.mode' = 'earliest-offset'
);

CREATE TABLE numeric_readings (
  log_partition BIGINT,
  log_offset BIGINT,
  aid STRING,
  cid STRING,
  dvalue DOUBLE,
  ts TIMESTAMP(3)
) WITH (
  'connector' = 'filesystem',
  'path' = '${out}/numeric-readings',
  'format' = 'parquet'
);

INSERT INTO numeric_readings
SELECT log_partition, log_offset, aid, cid, dvalue, ts
FROM metrics
WHERE data_type = 'Number' AND dvalue IS NOT NULL;
