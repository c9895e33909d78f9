-- Every version of every row; a version ends at the row's next change of any type.
WITH records AS (SELECT DISTINCT * FROM cdc_messages),
objects AS (
    SELECT "partition", "offset", value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
changes AS (
    SELECT "partition", "offset",
           json_extract_string(j, '$.database') AS database,
           json_extract_string(j, '$.table') AS table_name,
           json_extract_string(j, '$.type') AS type,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.ts'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts,
           CASE WHEN json_type(j, '$.data') = 'ARRAY'
                THEN json_transform(json_extract(j, '$.data'), '["MAP(VARCHAR, VARCHAR)"]') END AS data
    FROM objects
),
elements AS (
    SELECT database, table_name, type, ts, "partition", "offset", e.pos, e.row
    FROM changes,
         LATERAL (SELECT generate_subscripts(data, 1) AS pos, unnest(data) AS row) e
    WHERE type IN ('INSERT', 'UPDATE', 'DELETE') AND ts IS NOT NULL
),
keyed AS (SELECT *, row['id'] AS id FROM elements WHERE row['id'] IS NOT NULL),
ended AS (
    SELECT *, lead(ts) OVER w AS valid_to,
           count(*) FILTER (WHERE type <> 'DELETE') OVER w AS version
    FROM keyed
    WINDOW w AS (PARTITION BY database, table_name, id ORDER BY ts, "partition", "offset", pos)
)
SELECT database, table_name, id, version, ts AS valid_from, valid_to, row FROM ended WHERE type <> 'DELETE'
