-- Number of registry data rows.
SELECT count(*) AS total_num FROM registry_csv
WHERE line_no > 1 AND len(string_split(value, ',')) >= 4
