-- Records of the lamp topic at or after each partition's start offset.
WITH records AS (SELECT DISTINCT * FROM iot_messages WHERE topic = 'IOT-hQ3vTn8LwX2pRk7'),
starts AS (
    SELECT "partition", min("offset") AS start FROM records
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+08:00' GROUP BY "partition"
)
SELECT count(*) AS total FROM records r JOIN starts s USING ("partition") WHERE r."offset" >= s.start
