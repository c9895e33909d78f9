-- First and last broker time and message count per device.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
devices AS (
    SELECT json_extract_string(value::JSON, '$.deviceName') AS deviceName, "timestamp"
    FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)
SELECT deviceName, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS messages
FROM devices WHERE deviceName IS NOT NULL GROUP BY deviceName
