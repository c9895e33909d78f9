-- Latest status per device; offline wins ties.
WITH records AS (SELECT DISTINCT * FROM presence_messages),
objects AS (
    SELECT topic AS stream, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
rows AS (
    SELECT json_extract_string(j, '$.deviceName') AS device_name,
           CASE WHEN stream = 'sys-online' THEN '1' ELSE '0' END AS device_status,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS report_time
    FROM objects
    WHERE (stream = 'sys-online' AND starts_with(json_extract_string(j, '$.topic'), 'hello/'))
       OR (stream = 'sys-offline' AND starts_with(json_extract_string(j, '$.topic'), 'will/'))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_name
                                 ORDER BY report_time DESC, device_status ASC) AS r
    FROM rows WHERE device_name IS NOT NULL AND report_time IS NOT NULL
)
SELECT device_name, device_status, report_time FROM ranked WHERE r = 1
