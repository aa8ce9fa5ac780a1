SELECT 'i94country' AS "table", CAST(count(*) AS BIGINT) AS rows FROM country_codes
UNION ALL SELECT 'i94port', count(*) FROM port_codes
UNION ALL SELECT 'i94mode', count(*) FROM mode_codes
UNION ALL SELECT 'i94address', count(*) FROM state_codes
UNION ALL SELECT 'i94visa', count(*) FROM visa_codes
