-- Offset and broker-time ranges per partition of the four topic logs.
WITH logs AS (
    SELECT topic, "partition", "offset", "timestamp" FROM iot_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM presence_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM cdc_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM card_frames
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM logs GROUP BY topic, "partition"
