-- Messages per device by the latest presence event at or before them.
WITH messages AS (
    SELECT json_extract_string(j, '$.deviceName') AS device, json_extract_string(j, '$.timestamp') AS t
    FROM (SELECT value::JSON AS j FROM (SELECT DISTINCT * FROM iot_messages)
          WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT')
),
events AS (
    SELECT json_extract_string(j, '$.deviceName') AS device, json_extract_string(j, '$.timestamp') AS t,
           CASE WHEN stream = 'sys-online' THEN 1 ELSE 0 END AS online
    FROM (SELECT topic AS stream, value::JSON AS j FROM (SELECT DISTINCT * FROM presence_messages)
          WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT')
    WHERE (stream = 'sys-online' AND starts_with(json_extract_string(j, '$.topic'), 'hello/'))
       OR (stream = 'sys-offline' AND starts_with(json_extract_string(j, '$.topic'), 'will/'))
),
sent AS (
    SELECT device, CAST(t AS BIGINT) * CASE WHEN length(t) = 10 THEN 1000 ELSE 1 END AS ms FROM messages
    WHERE device IS NOT NULL AND regexp_full_match(t, '-?[0-9]+') AND length(CAST(TRY_CAST(t AS BIGINT) AS VARCHAR)) IN (10, 13)
),
status AS (
    SELECT device, CAST(t AS BIGINT) * CASE WHEN length(t) = 10 THEN 1000 ELSE 1 END AS ms, min(online) AS online FROM events
    WHERE device IS NOT NULL AND regexp_full_match(t, '-?[0-9]+') AND length(CAST(TRY_CAST(t AS BIGINT) AS VARCHAR)) IN (10, 13)
    GROUP BY ALL
)
SELECT device AS "deviceName", count(*) AS messages, count(*) FILTER (WHERE online = 1) AS online,
       count(*) FILTER (WHERE online = 0) AS offline, count(*) FILTER (WHERE online IS NULL) AS unknown
FROM sent ASOF LEFT JOIN status USING (device, ms) GROUP BY device
