-- Registry lines after each file's header, first four comma fields.
WITH parts AS (SELECT string_split(value, ',') AS f FROM registry_csv WHERE line_no > 1)
SELECT nullif(f[1], '') AS f0, nullif(f[2], '') AS f1, nullif(f[3], '') AS f2, nullif(f[4], '') AS f3
FROM parts WHERE len(f) >= 4
