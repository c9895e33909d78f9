-- Swipes and distinct cards per reader and local day, decoded from frame hex.
WITH records AS (SELECT DISTINCT * FROM card_frames),
frames AS (SELECT hex(value) AS h, octet_length(value) AS n FROM records WHERE value IS NOT NULL),
decodable AS (
    SELECT h, least(CAST('0x' || substring(h, 37, 2) AS INTEGER), (n - 29) // 8) AS k FROM frames
    WHERE n >= 37 AND starts_with(h, '3B00A5') AND regexp_full_match(substring(h, 7, 30), '(3[0-9]){15}')
),
indexed AS (SELECT h, unnest(range(k)) AS i FROM decodable WHERE k > 0),
swipes AS (
    SELECT decode(unhex(substring(h, 7, 30))) AS serial_no,
           CAST(CAST('0x' || substring(h, 2 * (32 + 8 * i) + 1, 2) || substring(h, 2 * (31 + 8 * i) + 1, 2)
                     || substring(h, 2 * (30 + 8 * i) + 1, 2) || substring(h, 2 * (29 + 8 * i) + 1, 2)
                     AS BIGINT) AS VARCHAR) AS card_no,
           CAST('0x' || substring(h, 2 * (36 + 8 * i) + 1, 2) || substring(h, 2 * (35 + 8 * i) + 1, 2)
                || substring(h, 2 * (34 + 8 * i) + 1, 2) || substring(h, 2 * (33 + 8 * i) + 1, 2)
                AS BIGINT) * 1000 AS create_time
    FROM indexed
)
SELECT serial_no, CAST((epoch_ms(create_time) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day,
       count(*) AS swipes, count(DISTINCT card_no) AS cards
FROM swipes GROUP BY ALL
