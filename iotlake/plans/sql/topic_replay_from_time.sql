-- The lamp topic replayed from its first offset at or after the start, per partition.
WITH records AS (SELECT DISTINCT * FROM iot_messages WHERE topic = 'IOT-hQ3vTn8LwX2pRk7'),
starts AS (
    SELECT "partition", min("offset") AS start FROM records
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+08:00' GROUP BY "partition"
)
SELECT strftime(r."timestamp" AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S') AS date,
       r."offset", r."partition", r.key, r.value
FROM records r JOIN starts s USING ("partition") WHERE r."offset" >= s.start
