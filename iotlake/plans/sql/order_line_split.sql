-- First five tab-separated fields of order lines with at least five.
WITH parts AS (SELECT path, line_no, string_split(value, chr(9)) AS f FROM order_lines)
SELECT path, line_no, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4
FROM parts WHERE len(f) >= 5
