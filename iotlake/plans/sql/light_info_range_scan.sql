-- Lighting rows whose light_id is an integer from 500 to 1000.
SELECT building, floor, section, area_type, remark, light_id, nwk_id FROM light_info
WHERE regexp_full_match(light_id, '\s*-?[0-9]+\s*')
  AND TRY_CAST(trim(light_id, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) BETWEEN 500 AND 1000
