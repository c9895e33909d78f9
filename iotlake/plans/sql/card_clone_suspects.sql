-- Neighbouring swipes of a card more than 1 km apart at more than 120 km/h.
WITH records AS (SELECT DISTINCT * FROM card_frames),
frames AS (SELECT hex(value) AS h, octet_length(value) AS n FROM records WHERE value IS NOT NULL),
decodable AS (
    SELECT h, least(CAST('0x' || substring(h, 37, 2) AS INTEGER), (n - 29) // 8) AS k FROM frames
    WHERE n >= 37 AND starts_with(h, '3B00A5') AND regexp_full_match(substring(h, 7, 30), '(3[0-9]){15}')
),
indexed AS (SELECT h, unnest(range(k)) AS i FROM decodable WHERE k > 0),
swipes AS (
    SELECT DISTINCT decode(unhex(substring(h, 7, 30))) AS serial_no,
           CAST(CAST('0x' || substring(h, 2 * (32 + 8 * i) + 1, 2) || substring(h, 2 * (31 + 8 * i) + 1, 2)
                     || substring(h, 2 * (30 + 8 * i) + 1, 2) || substring(h, 2 * (29 + 8 * i) + 1, 2)
                     AS BIGINT) AS VARCHAR) AS card_no,
           CAST('0x' || substring(h, 2 * (36 + 8 * i) + 1, 2) || substring(h, 2 * (35 + 8 * i) + 1, 2)
                || substring(h, 2 * (34 + 8 * i) + 1, 2) || substring(h, 2 * (33 + 8 * i) + 1, 2)
                AS BIGINT) * 1000 AS create_time,
           CAST(CAST(CAST('0x' || substring(h, 49, 2) || substring(h, 47, 2) || substring(h, 45, 2) || substring(h, 43, 2)
                          AS BIGINT) AS FLOAT) / 100000 AS FLOAT)::DOUBLE AS lon,
           CAST(CAST(CAST('0x' || substring(h, 57, 2) || substring(h, 55, 2) || substring(h, 53, 2) || substring(h, 51, 2)
                          AS BIGINT) AS FLOAT) / 100000 AS FLOAT)::DOUBLE AS lat
    FROM indexed
),
pairs AS (
    SELECT card_no, serial_no AS to_reader, create_time AS to_ms, lat, lon,
           lag(serial_no) OVER w AS from_reader, lag(create_time) OVER w AS from_ms,
           lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM swipes WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
    WINDOW w AS (PARTITION BY card_no ORDER BY create_time, serial_no, lat, lon)
),
measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
                  + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS distance_km
    FROM pairs WHERE from_reader <> to_reader
)
SELECT card_no, from_reader, from_ms, to_reader, to_ms, distance_km FROM measured
WHERE distance_km > 1 AND distance_km > 120 * (to_ms - from_ms) / 3600000
