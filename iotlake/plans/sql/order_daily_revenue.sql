-- Orders and revenue per day of create_time from the latest revisions.
WITH parts AS (SELECT path, line_no, string_split(value, chr(9)) AS f FROM order_lines),
orders AS (
    SELECT path, line_no, f[1] AS order_sn,
           CAST(trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) AS money,
           f[3] AS create_time, f[4] AS update_time
    FROM parts
    WHERE len(f) >= 5
      AND regexp_full_match(f[2], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY order_sn
               ORDER BY update_time COLLATE "C" DESC, path COLLATE "C" DESC, line_no DESC) AS r
    FROM orders
),
dated AS (
    SELECT TRY_CAST(try_strptime(substring(create_time, 1, 10), '%Y-%m-%d') AS DATE) AS day, money
    FROM latest WHERE r = 1
)
SELECT day, count(*) AS orders, sum(money) AS revenue FROM dated WHERE day IS NOT NULL GROUP BY day
