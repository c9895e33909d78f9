-- Power statistics of consumption points per area and cluster.
WITH records AS (SELECT DISTINCT * FROM iot_messages),
envelopes AS (
    SELECT value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
routed AS (
    SELECT replace(replace(json_extract_string(j, '$.content'), chr(10), ''), chr(13), '') AS c
    FROM envelopes
    WHERE json_extract_string(j, '$.topic') LIKE 'hQ3vTn8LwX2pRk7/%/user/event/consumption/post'
),
decoded AS (
    SELECT try(decode(from_base64(c))) AS txt FROM routed
    WHERE length(c) % 4 = 0 AND regexp_full_match(c, '[A-Za-z0-9+/]*={0,2}')
),
payloads AS (
    SELECT txt::JSON AS p FROM decoded
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
),
points AS (
    SELECT json_extract_string(p, '$.params.value.area') AS area,
           json_extract_string(p, '$.params.value.cluster') AS cluster,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.params.value.power'),
                                       '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(json_extract_string(p, '$.params.value.power')) AS DOUBLE) END AS pow
    FROM payloads
)
SELECT area, cluster, count(*) AS points, count(pow) AS pow_points, min(pow) AS min_pow,
       max(pow) AS max_pow, avg(pow) AS avg_pow
FROM points GROUP BY area, cluster
