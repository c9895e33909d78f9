-- Lamp-topic messages the mixed-unit archive files under dt=error, with why.
WITH records AS (SELECT DISTINCT * FROM iot_messages WHERE topic = 'IOT-hQ3vTn8LwX2pRk7' AND value IS NOT NULL),
checked AS (
    SELECT "partition", "offset", value,
           coalesce(json_valid(value) AND try(json_type(value::JSON)) = 'OBJECT', false) AS obj
    FROM records
),
stamped AS (
    SELECT *, CASE WHEN obj THEN try(json_extract_string(value, '$.timestamp')) END AS t FROM checked
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n FROM stamped
),
reasons AS (
    SELECT "partition", "offset", value,
           CASE WHEN NOT obj THEN 'bad_json'
                WHEN t IS NULL THEN 'no_timestamp'
                WHEN n IS NULL THEN 'not_integer'
                WHEN length(CAST(n AS VARCHAR)) NOT IN (10, 13) THEN 'bad_length' END AS reason
    FROM typed
)
SELECT "partition", "offset", reason, value FROM reasons WHERE reason IS NOT NULL
