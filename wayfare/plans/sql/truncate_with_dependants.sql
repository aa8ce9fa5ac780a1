SELECT 'i94address' AS "table", CAST(count(*) AS BIGINT) AS rows_removed FROM state_codes
UNION ALL SELECT 'immigration', count(*) FROM arrivals
UNION ALL SELECT 'demographics', count(*) FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
