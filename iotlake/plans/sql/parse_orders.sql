-- Order lines with a decimal money field as named rows.
WITH parts AS (SELECT path, line_no, string_split(value, chr(9)) AS f FROM order_lines)
SELECT path, line_no, f[1] AS order_sn, CAST(trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) AS money,
       f[3] AS create_time, f[4] AS update_time, f[5] AS date_interval
FROM parts
WHERE len(f) >= 5
  AND regexp_full_match(f[2], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
