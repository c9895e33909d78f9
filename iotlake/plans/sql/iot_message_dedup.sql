-- One record per messageId: earliest broker time, then topic, partition, offset.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
ids AS (
    SELECT json_extract_string(value::JSON, '$.messageId') AS messageId, topic, "partition",
           "offset", "timestamp", value
    FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY messageId
                                 ORDER BY "timestamp", topic, "partition", "offset") AS r
    FROM ids WHERE messageId IS NOT NULL
)
SELECT messageId, topic, "partition", "offset", "timestamp", value FROM ranked WHERE r = 1
