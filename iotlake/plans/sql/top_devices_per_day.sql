-- The ten devices with most messages per local day of broker time.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
devices AS (
    SELECT json_extract_string(value::JSON, '$.deviceName') AS deviceName,
           CAST(("timestamp" AT TIME ZONE 'Asia/Shanghai') AS DATE) AS day
    FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
counts AS (
    SELECT day, deviceName, count(*) AS messages FROM devices
    WHERE deviceName IS NOT NULL GROUP BY day, deviceName
),
ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY messages DESC,
                                        deviceName COLLATE "C" ASC) AS INTEGER) AS rank,
           deviceName, messages
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
