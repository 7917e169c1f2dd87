"""DuckDB reference queries for testing the ``feed`` jobs."""

from sensorloom.sources.platform_sql import DOCUMENTS, json_string

_UUID_PATTERN = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"

SUBSCRIPTION_STATUS = f"""
WITH entries AS (
    SELECT request_id, principal, unnest(components) AS entry,
           generate_subscripts(components, 1) AS place
    FROM feed_requests
), checked AS (
    SELECT request_id, count(DISTINCT entry[1:2]) AS channels,
           bool_and(coalesce(regexp_full_match(entry[1], {_UUID_PATTERN})
                             AND regexp_full_match(entry[2], {_UUID_PATTERN}), false)) AS well_formed,
           arg_min(entry[1], place) FILTER (g.aid IS NULL) AS denied
    FROM entries e LEFT JOIN account_grants g ON g.principal = e.principal AND g.aid = entry[1]
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN service IS NULL OR NOT regexp_full_match(service, '[A-Za-z0-9]+')
                 OR components IS NULL OR NOT well_formed THEN 'Invalid Input'
            ELSE coalesce('Invalid Token For Account ' || denied, 'OK') END AS status,
       if(status = 'OK', coalesce(channels, 0), 0) AS channels
FROM feed_requests LEFT JOIN checked USING (request_id)
"""

_SUBSCRIPTIONS = f"""(
    SELECT DISTINCT request_id, subscribed_at, ends_at,
           unnest([service || '.' || e[1] || '.' || e[2] FOR e IN components]) AS topic
    FROM (SELECT *, least(closed_at, lead(subscribed_at) OVER (
                        PARTITION BY connection_id ORDER BY subscribed_at, request_id)) AS ends_at
          FROM feed_requests)
    JOIN ({SUBSCRIPTION_STATUS}) USING (request_id) WHERE status = 'OK')"""
_IS_SUBSCRIPTION_ACTIVE = (
    "log_time >= subscribed_at AND (ends_at IS NULL OR log_time < ends_at)"
)

_ROUTED_RECORDS = f"""(
    SELECT log_partition, log_offset, log_time, payload,
           {json_string("document", "aid")} AS aid, {json_string("document", "cid")} AS cid,
           'metrics.' || aid || '.' || cid AS channel
    FROM {DOCUMENTS} WHERE aid != '' AND cid != '')"""

COMPONENT_SPLIT_JOB = (
    f"SELECT log_partition, log_offset, channel, payload FROM {_ROUTED_RECORDS}"
)

CHANNEL_FEED_JOB = f"""
SELECT DISTINCT request_id, topic, log_partition, log_offset, payload
FROM channel_records JOIN {_SUBSCRIPTIONS} USING (topic)
WHERE payload IS NOT NULL AND {_IS_SUBSCRIPTION_ACTIVE}
"""

SPLIT_TO_FEED_JOB = f"""
SELECT request_id, count(*) AS messages, count(DISTINCT channel) AS channels,
       sum(strlen(payload))::BIGINT AS payload_bytes
FROM {_ROUTED_RECORDS} JOIN {_SUBSCRIPTIONS} ON channel = topic
WHERE {_IS_SUBSCRIPTION_ACTIVE} GROUP BY ALL
"""

_ACCESS_STATES = """(
    SELECT principal, aid, changed_at, arg_max(action, change_id) = 'grant' AS holds
    FROM grant_changes WHERE action IN ('grant', 'withdraw') GROUP BY ALL)"""

ACCESS_PERIODS = f"""
SELECT principal, aid, min(g.changed_at) AS granted_at, w.changed_at AS withdrawn_at
FROM (FROM {_ACCESS_STATES} WHERE holds AND principal IS NOT NULL AND aid IS NOT NULL) g
ASOF LEFT JOIN (SELECT principal AS p, aid AS a, changed_at FROM {_ACCESS_STATES} WHERE NOT holds) w
  ON p = principal AND a = aid AND g.changed_at < w.changed_at
GROUP BY ALL
"""

FEED_GRANT_REVOCATION = f"""
WITH access AS {_ACCESS_STATES}, entries AS (
    SELECT *, unnest(components) AS entry
    FROM (SELECT *, lead(subscribed_at) OVER (
                      PARTITION BY connection_id ORDER BY subscribed_at, request_id) AS replaced_at
          FROM feed_requests)
), judged AS (
    SELECT request_id, subscribed_at, service || '.' || entry[1] || '.' || entry[2] AS topic,
           coalesce(regexp_full_match(service, '[A-Za-z0-9]+')
                    AND regexp_full_match(entry[1], {_UUID_PATTERN})
                    AND regexp_full_match(entry[2], {_UUID_PATTERN})
                    AND (SELECT arg_max(holds, changed_at) FROM access a
                         WHERE a.principal = e.principal AND a.aid = entry[1]
                           AND changed_at <= subscribed_at), false) AS allowed,
           least(closed_at, replaced_at,
                 (SELECT min(changed_at) FROM access a
                  WHERE a.principal = e.principal AND a.aid = entry[1]
                    AND changed_at > subscribed_at AND NOT holds)) AS ends_at
    FROM entries e
)
SELECT DISTINCT request_id, topic, log_partition, log_offset, payload
FROM channel_records
JOIN (FROM judged QUALIFY bool_and(allowed) OVER (PARTITION BY request_id)) USING (topic)
WHERE payload IS NOT NULL AND {_IS_SUBSCRIPTION_ACTIVE}
"""
