"""DuckDB reference queries for testing the ``ingest`` jobs."""

from sensorloom.sources.platform_sql import DOCUMENTS, LINES, parse_integer

BAD_RECORD_QUARANTINE = f"""
SELECT log_partition, log_offset,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN document IS NULL THEN 'malformed'
            WHEN absent IS NOT NULL THEN 'missing_field' WHEN unfit IS NOT NULL THEN 'bad_field'
            ELSE 'ok' END AS verdict,
       coalesce(absent, unfit) AS field_name
FROM (SELECT *,
             [n FOR n IN ['aid', 'value', 'on', 'cid', 'systemon', 'dataType']
                IF NOT list_contains(json_keys(document), n)][1] AS absent,
             [n FOR n IN ['on', 'systemon']
                IF (document ->> n) IS NOT NULL AND {parse_integer("(document ->> n)")} IS NULL
             ][1] AS unfit
      FROM {DOCUMENTS})
"""

DELIMITED_INGEST = f"SELECT * FROM {LINES}"

KEYED_JSON_EXPORT = """
SELECT log_partition, log_offset, json_object('aid', aid, 'cid', cid)::VARCHAR AS record_key,
       json_object('aid', aid, 'value', raw_value, 'on', on_ms, 'cid', cid,
                   'systemon', systemon_ms, 'dataType', data_type)::VARCHAR AS payload
FROM metrics WHERE aid IS NOT NULL AND cid IS NOT NULL
"""

SORTED_ARCHIVE = """
SELECT log_partition, log_offset, aid, cid, on_ms,
       row_number() OVER (ORDER BY aid NULLS LAST, cid NULLS LAST, on_ms NULLS LAST,
                                   log_partition, log_offset) AS row_no
FROM metrics
"""
