-- Online sessions from status transitions.
WITH records AS (SELECT DISTINCT * FROM presence_messages),
objects AS (
    SELECT topic AS stream, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
rows AS (
    SELECT DISTINCT json_extract_string(j, '$.deviceName') AS device_name,
           CASE WHEN stream = 'sys-online' THEN '1' ELSE '0' END AS device_status,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS report_time
    FROM objects
    WHERE (stream = 'sys-online' AND starts_with(json_extract_string(j, '$.topic'), 'hello/'))
       OR (stream = 'sys-offline' AND starts_with(json_extract_string(j, '$.topic'), 'will/'))
),
ordered AS (
    SELECT *, lag(device_status) OVER (PARTITION BY device_name
                                       ORDER BY report_time, device_status DESC) AS prev_status
    FROM rows WHERE device_name IS NOT NULL AND report_time IS NOT NULL
),
changes AS (
    SELECT device_name, report_time, device_status FROM ordered
    WHERE prev_status IS NULL OR prev_status <> device_status
),
sessions AS (
    SELECT device_name, report_time AS start_ms, device_status,
           lead(report_time) OVER (PARTITION BY device_name
                                   ORDER BY report_time, device_status DESC) AS end_ms
    FROM changes
)
SELECT device_name, start_ms, end_ms, end_ms - start_ms AS duration_ms
FROM sessions WHERE device_status = '1'
