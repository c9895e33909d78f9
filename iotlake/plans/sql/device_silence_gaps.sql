-- Consecutive messages of a device more than an hour apart.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
devices AS (
    SELECT json_extract_string(value::JSON, '$.deviceName') AS deviceName, "timestamp" AS ts
    FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
ordered AS (
    SELECT deviceName, ts, lead(ts) OVER (PARTITION BY deviceName ORDER BY ts) AS next_ts
    FROM devices WHERE deviceName IS NOT NULL
)
SELECT deviceName, ts AS gap_start, next_ts AS gap_end,
       epoch_ms(next_ts) - epoch_ms(ts) AS gap_ms
FROM ordered WHERE next_ts IS NOT NULL AND epoch_ms(next_ts) - epoch_ms(ts) > 3600000
