-- First offset at or after the replay start per partition of the lamp topic.
SELECT "partition", min("offset") AS "offset" FROM iot_messages
WHERE topic = 'IOT-hQ3vTn8LwX2pRk7'
  AND "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+08:00'
GROUP BY "partition"
