-- Daily energy and points per lamp, a retried message counted once.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
envelopes AS (
    SELECT value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
routed AS (
    SELECT json_extract_string(j, '$.messageId') AS message_id,
           replace(replace(json_extract_string(j, '$.content'), chr(10), ''), chr(13), '') AS c
    FROM envelopes
    WHERE json_extract_string(j, '$.topic') LIKE 'hQ3vTn8LwX2pRk7/%/user/event/consumption/post'
),
decoded AS (
    SELECT message_id, try(decode(from_base64(c))) AS txt FROM routed
    WHERE length(c) % 4 = 0 AND regexp_full_match(c, '[A-Za-z0-9+/]*={0,2}')
),
payloads AS (
    SELECT message_id, txt::JSON AS p FROM decoded
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
),
points AS (
    SELECT message_id,
           json_extract_string(p, '$.params.value.device_name') AS device_name,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.params.time'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(p, '$.params.time') AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.params.value.energy'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(json_extract_string(p, '$.params.value.energy')) AS DOUBLE) END AS energy,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.params.value.power'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(json_extract_string(p, '$.params.value.power')) AS DOUBLE) END AS pow
    FROM payloads
),
once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts) AS r
                   FROM points WHERE message_id IS NOT NULL) WHERE r = 1
    UNION ALL
    SELECT *, 1 AS r FROM points WHERE message_id IS NULL
)
SELECT device_name,
       CAST((epoch_ms(ts) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day,
       count(*) AS points, sum(energy) AS energy_sum, avg(pow) AS avg_pow
FROM once WHERE ts IS NOT NULL AND device_name IS NOT NULL GROUP BY ALL
