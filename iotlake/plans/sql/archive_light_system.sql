-- Messages of topic IOT-hQ3vTn8LwX2pRk7 with their archive day folder (auto rule).
WITH records AS (SELECT DISTINCT * FROM iot_messages WHERE topic = 'IOT-hQ3vTn8LwX2pRk7' AND value IS NOT NULL),
stamped AS (
    SELECT value,
           CASE WHEN coalesce(json_valid(value) AND try(json_type(value::JSON)) = 'OBJECT', false)
                THEN try(json_extract_string(value, '$.timestamp')) END AS t
    FROM records
),
typed AS (SELECT value, CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n FROM stamped)
SELECT coalesce(CASE WHEN length(CAST(n AS VARCHAR)) = 13 THEN strftime((epoch_ms(n) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai', '%Y%m%d')
                     WHEN length(CAST(n AS VARCHAR)) = 10 THEN strftime((epoch_ms(n * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai', '%Y%m%d') END, 'error') AS dt, value FROM typed
