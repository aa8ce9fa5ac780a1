SELECT 'arrival_records' AS "table", 'cicid' AS "column", CAST(count(*) FILTER (WHERE cicid IS NULL) AS BIGINT) AS nulls FROM arrival_records
UNION ALL SELECT 'arrival_records', 'i94yr', count(*) FILTER (WHERE i94yr IS NULL) FROM arrival_records
UNION ALL SELECT 'arrival_records', 'i94mon', count(*) FILTER (WHERE i94mon IS NULL) FROM arrival_records
UNION ALL SELECT 'city_demographics', 'city', count(*) FILTER (WHERE city IS NULL) FROM city_demographics
UNION ALL SELECT 'city_demographics', 'state_code', count(*) FILTER (WHERE state_code IS NULL) FROM city_demographics
UNION ALL SELECT 'city_demographics', 'race', count(*) FILTER (WHERE race IS NULL) FROM city_demographics
UNION ALL SELECT 'airport_listing', 'ident', count(*) FILTER (WHERE ident IS NULL) FROM airport_listing
UNION ALL SELECT 'city_temperatures', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM city_temperatures
UNION ALL SELECT 'city_temperatures', 'City', count(*) FILTER (WHERE City IS NULL) FROM city_temperatures
UNION ALL SELECT 'city_temperatures', 'Latitude', count(*) FILTER (WHERE Latitude IS NULL) FROM city_temperatures
UNION ALL SELECT 'city_temperatures', 'Longitude', count(*) FILTER (WHERE Longitude IS NULL) FROM city_temperatures
