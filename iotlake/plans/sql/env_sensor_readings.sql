-- Typed temperature and humidity readings of the environment sensors.
WITH records AS (SELECT DISTINCT * FROM iot_messages WHERE topic = 'IOT-zM5cY1bJq9GfD4s'),
envelopes AS (
    SELECT value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
fields AS (
    SELECT json_extract_string(j, '$.deviceName') AS device_name,
           json_extract_string(j, '$.timestamp') AS t,
           replace(replace(json_extract_string(j, '$.content'), chr(10), ''), chr(13), '') AS c
    FROM envelopes
),
decoded AS (
    SELECT device_name, t, try(decode(from_base64(c))) AS txt FROM fields
    WHERE length(c) % 4 = 0 AND regexp_full_match(c, '[A-Za-z0-9+/]*={0,2}')
),
payloads AS (
    SELECT device_name, t, txt::JSON AS p FROM decoded
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
)
SELECT device_name, json_extract_string(p, '$.addressCode') AS address_code,
       CASE WHEN regexp_full_match(json_extract_string(p, '$.temp'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(json_extract_string(p, '$.temp')) AS DOUBLE) END AS temp,
       CASE WHEN regexp_full_match(json_extract_string(p, '$.hum'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(json_extract_string(p, '$.hum')) AS DOUBLE) END AS hum,
       CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS time_ms
FROM payloads
