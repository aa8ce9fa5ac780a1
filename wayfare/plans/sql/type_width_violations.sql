, checks AS (
    SELECT 'immigration' AS t, 'i94port' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(i94port)) > 5) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'i94addr' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(i94addr)) > 5) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'visapost' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(visapost)) > 5) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'occup' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(occup)) > 5) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'airline' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(airline)) > 5) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'visatype' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(visatype)) > 5) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'entdepa' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(entdepa)) > 1) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'entdepd' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(entdepd)) > 1) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'entdepu' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(entdepu)) > 1) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'matflag' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(matflag)) > 1) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'gender' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(gender)) > 1) AS v FROM arrival_records
    UNION ALL SELECT 'immigration' AS t, 'fltno' AS c, 'width' AS r, count(*) FILTER (WHERE length(rtrim(fltno)) > 50) AS v FROM arrival_records
    UNION ALL SELECT 'immigration', 'i94yr', 'range', count(*) FILTER (WHERE round_even(i94yr, 0) < -2147483648 OR round_even(i94yr, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'i94mon', 'range', count(*) FILTER (WHERE round_even(i94mon, 0) < -2147483648 OR round_even(i94mon, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'i94cit', 'range', count(*) FILTER (WHERE round_even(i94cit, 0) < -2147483648 OR round_even(i94cit, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'i94res', 'range', count(*) FILTER (WHERE round_even(i94res, 0) < -2147483648 OR round_even(i94res, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'i94mode', 'range', count(*) FILTER (WHERE round_even(i94mode, 0) < -2147483648 OR round_even(i94mode, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'i94bir', 'range', count(*) FILTER (WHERE round_even(i94bir, 0) < -2147483648 OR round_even(i94bir, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'i94visa', 'range', count(*) FILTER (WHERE round_even(i94visa, 0) < -2147483648 OR round_even(i94visa, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'count', 'range', count(*) FILTER (WHERE round_even(count, 0) < -2147483648 OR round_even(count, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'biryear', 'range', count(*) FILTER (WHERE round_even(biryear, 0) < -2147483648 OR round_even(biryear, 0) > 2147483647) FROM arrival_records
    UNION ALL SELECT 'immigration', 'dtadfile', 'parse', count(*) FILTER (WHERE dtadfile IS NOT NULL AND NOT regexp_matches(dtadfile, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM arrival_records
    UNION ALL SELECT 'demographics', 'city', 'width', count(*) FILTER (WHERE length(rtrim(city)) > 50) FROM city_demographics
    UNION ALL SELECT 'demographics', 'state_code', 'width', count(*) FILTER (WHERE length(rtrim(state_code)) > 5) FROM city_demographics
    UNION ALL SELECT 'demographics', 'race', 'width', count(*) FILTER (WHERE length(rtrim(race)) > 100) FROM city_demographics
    UNION ALL SELECT 'demographics', 'median_age', 'parse', count(*) FILTER (WHERE median_age IS NOT NULL AND NOT regexp_matches(median_age, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'demographics', 'male_population', 'parse', count(*) FILTER (WHERE male_population IS NOT NULL AND NOT regexp_matches(male_population, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'demographics', 'female_population', 'parse', count(*) FILTER (WHERE female_population IS NOT NULL AND NOT regexp_matches(female_population, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'demographics', 'total_population', 'parse', count(*) FILTER (WHERE total_population IS NOT NULL AND NOT regexp_matches(total_population, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'demographics', 'no_of_veterans', 'parse', count(*) FILTER (WHERE number_of_veterans IS NOT NULL AND NOT regexp_matches(number_of_veterans, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'demographics', 'foreign_born', 'parse', count(*) FILTER (WHERE foreign_born IS NOT NULL AND NOT regexp_matches(foreign_born, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'demographics', 'avg_household_size', 'parse', count(*) FILTER (WHERE average_household_size IS NOT NULL AND NOT regexp_matches(average_household_size, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'demographics', 'count', 'parse', count(*) FILTER (WHERE count IS NOT NULL AND NOT regexp_matches(count, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')) FROM city_demographics
    UNION ALL SELECT 'airport_codes', 'ident', 'width', count(*) FILTER (WHERE length(rtrim(ident)) > 10) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'type', 'width', count(*) FILTER (WHERE length(rtrim(type)) > 100) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'continent', 'width', count(*) FILTER (WHERE length(rtrim(continent)) > 50) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'iso_country', 'width', count(*) FILTER (WHERE length(rtrim(iso_country)) > 50) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'iso_region', 'width', count(*) FILTER (WHERE length(rtrim(iso_region)) > 50) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'gps_code', 'width', count(*) FILTER (WHERE length(rtrim(gps_code)) > 50) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'iata_code', 'width', count(*) FILTER (WHERE length(rtrim(iata_code)) > 50) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'local_code', 'width', count(*) FILTER (WHERE length(rtrim(local_code)) > 50) FROM airport_listing
    UNION ALL SELECT 'airport_codes', 'coordinates', 'width', count(*) FILTER (WHERE length(rtrim(coordinates)) > 50) FROM airport_listing
    UNION ALL SELECT 'global_temperature', 'city', 'width', count(*) FILTER (WHERE length(rtrim(City)) > 100) FROM city_temperatures
    UNION ALL SELECT 'global_temperature', 'country', 'width', count(*) FILTER (WHERE length(rtrim(Country)) > 100) FROM city_temperatures
    UNION ALL SELECT 'global_temperature', 'latitude', 'width', count(*) FILTER (WHERE length(rtrim(Latitude)) > 100) FROM city_temperatures
    UNION ALL SELECT 'global_temperature', 'longitude', 'width', count(*) FILTER (WHERE length(rtrim(Longitude)) > 100) FROM city_temperatures
)
SELECT t AS "table", c AS "column", r AS rule, CAST(v AS BIGINT) AS violations FROM checks WHERE v > 0
