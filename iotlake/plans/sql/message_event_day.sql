-- Archive day of every message under the millisecond and the mixed-unit rule.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
stamped AS (
    SELECT topic, "partition", "offset",
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                THEN json_extract_string(value::JSON, '$.timestamp') END AS t
    FROM records
),
typed AS (
    SELECT topic, "partition", "offset",
           CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n
    FROM stamped
)
SELECT topic, "partition", "offset",
       coalesce(CASE WHEN n >= 253402272000000 THEN '+' ELSE '' END || strftime((epoch_ms(n) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai', '%Y%m%d'),
                'error') AS dt_ms,
       coalesce(CASE WHEN length(CAST(n AS VARCHAR)) = 13
                     THEN strftime((epoch_ms(n) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai', '%Y%m%d')
                     WHEN length(CAST(n AS VARCHAR)) = 10
                     THEN strftime((epoch_ms(n * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai', '%Y%m%d')
                END, 'error') AS dt_auto
FROM typed
