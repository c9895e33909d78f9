-- Messages of topic IOT-zM5cY1bJq9GfD4s with their archive day folder (ms rule).
WITH records AS (SELECT DISTINCT * FROM iot_messages WHERE topic = 'IOT-zM5cY1bJq9GfD4s' AND value IS NOT NULL),
stamped AS (
    SELECT value,
           CASE WHEN coalesce(json_valid(value) AND try(json_type(value::JSON)) = 'OBJECT', false)
                THEN try(json_extract_string(value, '$.timestamp')) END AS t
    FROM records
),
typed AS (SELECT value, CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n FROM stamped)
SELECT coalesce(strftime((epoch_ms(n) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai', '%Y%m%d'), 'error') AS dt, value FROM typed
