-- Late, early and total messages per topic and local day of broker time.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
stamped AS (
    SELECT topic, "timestamp",
           json_extract_string(value::JSON, '$.timestamp') AS t
    FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
typed AS (
    SELECT topic, "timestamp",
           CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n
    FROM stamped
),
device AS (
    SELECT topic, "timestamp",
           CASE WHEN length(CAST(n AS VARCHAR)) = 13 THEN n
                WHEN length(CAST(n AS VARCHAR)) = 10 THEN n * 1000 END AS dev_ms
    FROM typed
),
lagged AS (
    SELECT topic, CAST(("timestamp" AT TIME ZONE 'Asia/Shanghai') AS DATE) AS day,
           epoch_ms("timestamp") - dev_ms AS lag_ms
    FROM device WHERE dev_ms IS NOT NULL
)
SELECT topic, day, count(*) AS records,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late,
       max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms < 0) AS early
FROM lagged GROUP BY topic, day
