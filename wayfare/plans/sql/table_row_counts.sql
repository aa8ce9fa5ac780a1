SELECT 'arrival_records' AS "table", CAST(count(*) AS BIGINT) AS rows FROM arrival_records
UNION ALL SELECT 'label_files', count(*) FROM label_files
UNION ALL SELECT 'city_demographics', count(*) FROM city_demographics
UNION ALL SELECT 'airport_listing', count(*) FROM airport_listing
UNION ALL SELECT 'city_temperatures', count(*) FROM city_temperatures
