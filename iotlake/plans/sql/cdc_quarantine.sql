-- Change records the archive drops or files under dt=error, with the reason.
WITH records AS (SELECT DISTINCT * FROM cdc_messages),
checked AS (
    SELECT "partition", "offset", value,
           coalesce(json_valid(value) AND try(json_type(value::JSON)) = 'OBJECT', false) AS ok
    FROM records
),
fields AS (
    SELECT "partition", "offset", value, ok,
           CASE WHEN ok THEN try(json_extract_string(value, '$.type')) END AS type,
           CASE WHEN ok THEN try(json_extract_string(value, '$.ts')) END AS ts
    FROM checked
),
reasons AS (
    SELECT "partition", "offset", value,
           CASE WHEN NOT ok THEN 'not_json'
                WHEN type IS NULL OR type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'not_dml'
                WHEN NOT coalesce(regexp_full_match(ts, '-?[0-9]+'), false)
                     OR TRY_CAST(ts AS BIGINT) IS NULL THEN 'bad_ts' END AS reason
    FROM fields
)
SELECT "partition", "offset", reason, value FROM reasons WHERE reason IS NOT NULL
