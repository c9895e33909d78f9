-- Sensor readings at every full hour, interpolated over gaps of up to 12 hours.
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
),
readings AS (
    SELECT device_name, json_extract_string(p, '$.addressCode') AS address_code,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.temp'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(json_extract_string(p, '$.temp')) AS DOUBLE) END AS temp,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.hum'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(json_extract_string(p, '$.hum')) AS DOUBLE) END AS hum,
           CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS time_ms
    FROM payloads
),
timed AS (
    SELECT *, CASE length(time_ms::VARCHAR) WHEN 13 THEN time_ms WHEN 10 THEN time_ms * 1000 END AS ms
    FROM readings WHERE device_name IS NOT NULL
),
points AS (
    SELECT device_name, measure, ms, avg(value) AS value
    FROM (SELECT DISTINCT device_name, 'temp' AS measure, ms, "temp" AS value FROM timed
          UNION ALL SELECT DISTINCT device_name, 'hum', ms, hum FROM timed)
    WHERE ms IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT *, lead(ms) OVER w AS ms1, lead(value) OVER w AS value1
    FROM points WINDOW w AS (PARTITION BY device_name, measure ORDER BY ms)
),
hours AS (
    -- From each reading on, up to but not including the next one.
    SELECT *, unnest(range(CAST(ceil(ms / 3600000) AS BIGINT) * 3600000,
                           CASE WHEN ms1 - ms <= 43200000 THEN ms1 ELSE ms + 1 END, 3600000)) AS h FROM lines
)
SELECT device_name, measure, make_timestamp(h * 1000) AS hour,
       CASE WHEN h = ms THEN value ELSE value + (value1 - value) * (h - ms) / (ms1 - ms) END AS value
FROM hours
