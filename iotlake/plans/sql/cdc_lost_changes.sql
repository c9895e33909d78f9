-- Changes that do not fit the row's state after the change before them.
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
                THEN json_transform(json_extract(j, '$.data'), '["MAP(VARCHAR, VARCHAR)"]') END AS data,
           CASE WHEN json_type(j, '$.old') = 'ARRAY'
                THEN json_transform(json_extract(j, '$.old'), '["MAP(VARCHAR, VARCHAR)"]') END AS old
    FROM objects
),
elements AS (
    SELECT database, table_name, type, ts, "partition", "offset", e.pos, e.row, old[e.pos] AS old
    FROM changes,
         LATERAL (SELECT generate_subscripts(data, 1) AS pos, unnest(data) AS row) e
    WHERE type IN ('INSERT', 'UPDATE', 'DELETE') AND ts IS NOT NULL
),
keyed AS (SELECT *, row['id'] AS id FROM elements WHERE row['id'] IS NOT NULL),
after AS (
    SELECT *, lag(type) OVER w AS last_type, lag(row) OVER w AS state
    FROM keyed
    WINDOW w AS (PARTITION BY database, table_name, id ORDER BY ts, "partition", "offset", pos)
),
judged AS (
    SELECT *, CASE
        WHEN last_type IS NULL THEN NULL
        WHEN type = 'INSERT' AND last_type <> 'DELETE' THEN 'exists'
        WHEN type <> 'INSERT' AND last_type = 'DELETE' THEN 'missing'
        WHEN type = 'UPDATE' AND len(list_filter(map_entries(old), lambda e: e.value IS DISTINCT FROM state[e.key])) > 0
            THEN 'old_differs' END AS problem
    FROM after
)
SELECT "partition", "offset", pos - 1 AS position, database, table_name, id, ts, problem FROM judged WHERE problem IS NOT NULL
