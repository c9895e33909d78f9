-- Online hello/ events as '1' and offline will/ events as '0'.
WITH records AS (SELECT DISTINCT * FROM presence_messages),
objects AS (
    SELECT topic AS stream, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
rows AS (
    SELECT json_extract_string(j, '$.deviceName') AS device_name,
           CASE WHEN stream = 'sys-online' THEN '1' ELSE '0' END AS device_status,
           json_extract_string(j, '$.timestamp') AS t
    FROM objects
    WHERE (stream = 'sys-online' AND starts_with(json_extract_string(j, '$.topic'), 'hello/'))
       OR (stream = 'sys-offline' AND starts_with(json_extract_string(j, '$.topic'), 'will/'))
)
SELECT device_name, device_status,
       CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS report_time,
       CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS time_stamp
FROM rows
