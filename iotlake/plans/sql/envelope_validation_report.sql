-- Device messages per topic by their first validation problem, or ok.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
checked AS (
    SELECT topic, value,
           coalesce(json_valid(value) AND try(json_type(value::JSON)) = 'OBJECT', false) AS obj
    FROM records
),
fields AS (
    SELECT topic, value, obj,
           CASE WHEN obj THEN try(json_type(value, '$.content')) END AS content_type,
           CASE WHEN obj THEN replace(replace(try(json_extract_string(value, '$.content')), chr(10), ''), chr(13), '') END AS c,
           CASE WHEN obj THEN try(json_extract_string(value, '$.timestamp')) END AS t
    FROM checked
),
decoded AS (
    SELECT *, CASE WHEN length(c) % 4 = 0 AND regexp_full_match(c, '[A-Za-z0-9+/]*={0,2}')
                   THEN try(from_base64(c)) END AS raw
    FROM fields
),
texts AS (SELECT *, try(decode(raw)) AS txt FROM decoded),
status AS (
    SELECT topic,
           CASE WHEN value IS NULL OR value = '' THEN 'null_value'
                WHEN NOT obj THEN 'bad_json'
                WHEN content_type IS DISTINCT FROM 'VARCHAR' THEN 'no_content'
                WHEN raw IS NULL THEN 'bad_base64'
                WHEN txt IS NULL THEN 'bad_utf8'
                WHEN NOT coalesce(json_valid(txt) AND try(json_type(txt::JSON)) = 'OBJECT', false) THEN 'bad_payload'
                WHEN NOT coalesce(regexp_full_match(t, '-?[0-9]+'), false) OR TRY_CAST(t AS BIGINT) IS NULL
                     THEN 'bad_timestamp'
                ELSE 'ok' END AS status
    FROM texts
)
SELECT topic, status, count(*) AS records FROM status GROUP BY topic, status
