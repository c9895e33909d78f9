-- Row-change messages of type INSERT, UPDATE or DELETE with their archive day folder.
WITH records AS (SELECT DISTINCT * FROM cdc_messages),
kept AS (
    SELECT value, try(json_extract_string(value, '$.ts')) AS t FROM records
    WHERE coalesce(json_valid(value) AND try(json_type(value::JSON)) = 'OBJECT', false)
      AND try(json_extract_string(value, '$.type')) IN ('INSERT', 'UPDATE', 'DELETE')
),
typed AS (SELECT value, CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n FROM kept)
SELECT coalesce(strftime((epoch_ms(n) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai', '%Y%m%d'), 'error') AS dt,
       value
FROM typed
