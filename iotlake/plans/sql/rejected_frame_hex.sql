-- Card frames that yield no swipe, as upper-case hex.
WITH records AS (SELECT DISTINCT * FROM card_frames),
framed AS (SELECT "partition", "offset", value, hex(value) AS h, octet_length(value) AS n FROM records),
judged AS (
    SELECT *, coalesce(n >= 37 AND starts_with(h, '3B00A5')
                       AND regexp_full_match(substring(h, 7, 30), '(3[0-9]){15}')
                       AND substring(h, 37, 2) <> '00', false) AS yields
    FROM framed
)
SELECT "partition", "offset", CAST(n AS INTEGER) AS length, h AS hex FROM judged WHERE NOT yields
