-- Change messages and changed rows per local day, database, table and type.
WITH records AS (SELECT DISTINCT * FROM cdc_messages),
objects AS (
    SELECT value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
fields AS (
    SELECT json_extract_string(j, '$.database') AS database,
           json_extract_string(j, '$.table') AS table_name,
           json_extract_string(j, '$.type') AS type,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.ts'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts,
           CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_array_length(j, '$.data') ELSE 0 END AS n
    FROM objects
)
SELECT CAST((epoch_ms(ts) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day,
       database, table_name, type, count(*) AS messages, CAST(sum(n) AS BIGINT) AS changed_rows
FROM fields
WHERE type IN ('INSERT', 'UPDATE', 'DELETE') AND ts IS NOT NULL
GROUP BY ALL
