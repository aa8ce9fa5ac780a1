SELECT 'staging_immigration' AS "table", CAST(count(*) AS BIGINT) AS rows FROM arrival_records
UNION ALL SELECT 'staging_demographics', count(*) FROM city_demographics
UNION ALL SELECT 'staging_airport_codes', count(*) FROM airport_listing
UNION ALL SELECT 'staging_global_temperature', count(*) FROM city_temperatures
UNION ALL SELECT 'staging_i94country', count(*) FROM country_codes
UNION ALL SELECT 'staging_i94port', count(*) FROM port_codes
UNION ALL SELECT 'staging_i94mode', count(*) FROM mode_codes
UNION ALL SELECT 'staging_i94address', count(*) FROM state_codes
UNION ALL SELECT 'staging_i94visa', count(*) FROM visa_codes
