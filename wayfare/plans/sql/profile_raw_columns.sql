, profile AS (
    SELECT 'arrival_records' AS t, 'cicid' AS c, count(*) AS n, count(*) FILTER (WHERE "cicid" IS NULL) AS nulls, count(DISTINCT "cicid") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94yr' AS c, count(*) AS n, count(*) FILTER (WHERE "i94yr" IS NULL) AS nulls, count(DISTINCT "i94yr") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94mon' AS c, count(*) AS n, count(*) FILTER (WHERE "i94mon" IS NULL) AS nulls, count(DISTINCT "i94mon") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94cit' AS c, count(*) AS n, count(*) FILTER (WHERE "i94cit" IS NULL) AS nulls, count(DISTINCT "i94cit") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94res' AS c, count(*) AS n, count(*) FILTER (WHERE "i94res" IS NULL) AS nulls, count(DISTINCT "i94res") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94port' AS c, count(*) AS n, count(*) FILTER (WHERE "i94port" IS NULL) AS nulls, count(DISTINCT "i94port") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'arrdate' AS c, count(*) AS n, count(*) FILTER (WHERE "arrdate" IS NULL) AS nulls, count(DISTINCT "arrdate") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94mode' AS c, count(*) AS n, count(*) FILTER (WHERE "i94mode" IS NULL) AS nulls, count(DISTINCT "i94mode") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94addr' AS c, count(*) AS n, count(*) FILTER (WHERE "i94addr" IS NULL) AS nulls, count(DISTINCT "i94addr") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'depdate' AS c, count(*) AS n, count(*) FILTER (WHERE "depdate" IS NULL) AS nulls, count(DISTINCT "depdate") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94bir' AS c, count(*) AS n, count(*) FILTER (WHERE "i94bir" IS NULL) AS nulls, count(DISTINCT "i94bir") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'i94visa' AS c, count(*) AS n, count(*) FILTER (WHERE "i94visa" IS NULL) AS nulls, count(DISTINCT "i94visa") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'count' AS c, count(*) AS n, count(*) FILTER (WHERE "count" IS NULL) AS nulls, count(DISTINCT "count") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'dtadfile' AS c, count(*) AS n, count(*) FILTER (WHERE "dtadfile" IS NULL) AS nulls, count(DISTINCT "dtadfile") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'visapost' AS c, count(*) AS n, count(*) FILTER (WHERE "visapost" IS NULL) AS nulls, count(DISTINCT "visapost") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'occup' AS c, count(*) AS n, count(*) FILTER (WHERE "occup" IS NULL) AS nulls, count(DISTINCT "occup") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'entdepa' AS c, count(*) AS n, count(*) FILTER (WHERE "entdepa" IS NULL) AS nulls, count(DISTINCT "entdepa") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'entdepd' AS c, count(*) AS n, count(*) FILTER (WHERE "entdepd" IS NULL) AS nulls, count(DISTINCT "entdepd") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'entdepu' AS c, count(*) AS n, count(*) FILTER (WHERE "entdepu" IS NULL) AS nulls, count(DISTINCT "entdepu") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'matflag' AS c, count(*) AS n, count(*) FILTER (WHERE "matflag" IS NULL) AS nulls, count(DISTINCT "matflag") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'biryear' AS c, count(*) AS n, count(*) FILTER (WHERE "biryear" IS NULL) AS nulls, count(DISTINCT "biryear") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'dtaddto' AS c, count(*) AS n, count(*) FILTER (WHERE "dtaddto" IS NULL) AS nulls, count(DISTINCT "dtaddto") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'gender' AS c, count(*) AS n, count(*) FILTER (WHERE "gender" IS NULL) AS nulls, count(DISTINCT "gender") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'insnum' AS c, count(*) AS n, count(*) FILTER (WHERE "insnum" IS NULL) AS nulls, count(DISTINCT "insnum") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'airline' AS c, count(*) AS n, count(*) FILTER (WHERE "airline" IS NULL) AS nulls, count(DISTINCT "airline") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'admnum' AS c, count(*) AS n, count(*) FILTER (WHERE "admnum" IS NULL) AS nulls, count(DISTINCT "admnum") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'fltno' AS c, count(*) AS n, count(*) FILTER (WHERE "fltno" IS NULL) AS nulls, count(DISTINCT "fltno") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'visatype' AS c, count(*) AS n, count(*) FILTER (WHERE "visatype" IS NULL) AS nulls, count(DISTINCT "visatype") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'extract_file' AS c, count(*) AS n, count(*) FILTER (WHERE "extract_file" IS NULL) AS nulls, count(DISTINCT "extract_file") AS d FROM arrival_records
    UNION ALL SELECT 'arrival_records' AS t, 'received_at' AS c, count(*) AS n, count(*) FILTER (WHERE "received_at" IS NULL) AS nulls, count(DISTINCT "received_at") AS d FROM arrival_records
    UNION ALL SELECT 'label_files' AS t, 'file_name' AS c, count(*) AS n, count(*) FILTER (WHERE "file_name" IS NULL) AS nulls, count(DISTINCT "file_name") AS d FROM label_files
    UNION ALL SELECT 'label_files' AS t, 'content' AS c, count(*) AS n, count(*) FILTER (WHERE "content" IS NULL) AS nulls, count(DISTINCT "content") AS d FROM label_files
    UNION ALL SELECT 'city_demographics' AS t, 'city' AS c, count(*) AS n, count(*) FILTER (WHERE "city" IS NULL) AS nulls, count(DISTINCT "city") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'state' AS c, count(*) AS n, count(*) FILTER (WHERE "state" IS NULL) AS nulls, count(DISTINCT "state") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'median_age' AS c, count(*) AS n, count(*) FILTER (WHERE "median_age" IS NULL) AS nulls, count(DISTINCT "median_age") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'male_population' AS c, count(*) AS n, count(*) FILTER (WHERE "male_population" IS NULL) AS nulls, count(DISTINCT "male_population") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'female_population' AS c, count(*) AS n, count(*) FILTER (WHERE "female_population" IS NULL) AS nulls, count(DISTINCT "female_population") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'total_population' AS c, count(*) AS n, count(*) FILTER (WHERE "total_population" IS NULL) AS nulls, count(DISTINCT "total_population") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'number_of_veterans' AS c, count(*) AS n, count(*) FILTER (WHERE "number_of_veterans" IS NULL) AS nulls, count(DISTINCT "number_of_veterans") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'foreign_born' AS c, count(*) AS n, count(*) FILTER (WHERE "foreign_born" IS NULL) AS nulls, count(DISTINCT "foreign_born") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'average_household_size' AS c, count(*) AS n, count(*) FILTER (WHERE "average_household_size" IS NULL) AS nulls, count(DISTINCT "average_household_size") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'state_code' AS c, count(*) AS n, count(*) FILTER (WHERE "state_code" IS NULL) AS nulls, count(DISTINCT "state_code") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'race' AS c, count(*) AS n, count(*) FILTER (WHERE "race" IS NULL) AS nulls, count(DISTINCT "race") AS d FROM city_demographics
    UNION ALL SELECT 'city_demographics' AS t, 'count' AS c, count(*) AS n, count(*) FILTER (WHERE "count" IS NULL) AS nulls, count(DISTINCT "count") AS d FROM city_demographics
    UNION ALL SELECT 'airport_listing' AS t, 'ident' AS c, count(*) AS n, count(*) FILTER (WHERE "ident" IS NULL) AS nulls, count(DISTINCT "ident") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'type' AS c, count(*) AS n, count(*) FILTER (WHERE "type" IS NULL) AS nulls, count(DISTINCT "type") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'name' AS c, count(*) AS n, count(*) FILTER (WHERE "name" IS NULL) AS nulls, count(DISTINCT "name") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'elevation_ft' AS c, count(*) AS n, count(*) FILTER (WHERE "elevation_ft" IS NULL) AS nulls, count(DISTINCT "elevation_ft") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'continent' AS c, count(*) AS n, count(*) FILTER (WHERE "continent" IS NULL) AS nulls, count(DISTINCT "continent") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'iso_country' AS c, count(*) AS n, count(*) FILTER (WHERE "iso_country" IS NULL) AS nulls, count(DISTINCT "iso_country") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'iso_region' AS c, count(*) AS n, count(*) FILTER (WHERE "iso_region" IS NULL) AS nulls, count(DISTINCT "iso_region") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'municipality' AS c, count(*) AS n, count(*) FILTER (WHERE "municipality" IS NULL) AS nulls, count(DISTINCT "municipality") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'gps_code' AS c, count(*) AS n, count(*) FILTER (WHERE "gps_code" IS NULL) AS nulls, count(DISTINCT "gps_code") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'iata_code' AS c, count(*) AS n, count(*) FILTER (WHERE "iata_code" IS NULL) AS nulls, count(DISTINCT "iata_code") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'local_code' AS c, count(*) AS n, count(*) FILTER (WHERE "local_code" IS NULL) AS nulls, count(DISTINCT "local_code") AS d FROM airport_listing
    UNION ALL SELECT 'airport_listing' AS t, 'coordinates' AS c, count(*) AS n, count(*) FILTER (WHERE "coordinates" IS NULL) AS nulls, count(DISTINCT "coordinates") AS d FROM airport_listing
    UNION ALL SELECT 'city_temperatures' AS t, 'dt' AS c, count(*) AS n, count(*) FILTER (WHERE "dt" IS NULL) AS nulls, count(DISTINCT "dt") AS d FROM city_temperatures
    UNION ALL SELECT 'city_temperatures' AS t, 'AverageTemperature' AS c, count(*) AS n, count(*) FILTER (WHERE "AverageTemperature" IS NULL) AS nulls, count(DISTINCT "AverageTemperature") AS d FROM city_temperatures
    UNION ALL SELECT 'city_temperatures' AS t, 'AverageTemperatureUncertainty' AS c, count(*) AS n, count(*) FILTER (WHERE "AverageTemperatureUncertainty" IS NULL) AS nulls, count(DISTINCT "AverageTemperatureUncertainty") AS d FROM city_temperatures
    UNION ALL SELECT 'city_temperatures' AS t, 'City' AS c, count(*) AS n, count(*) FILTER (WHERE "City" IS NULL) AS nulls, count(DISTINCT "City") AS d FROM city_temperatures
    UNION ALL SELECT 'city_temperatures' AS t, 'Country' AS c, count(*) AS n, count(*) FILTER (WHERE "Country" IS NULL) AS nulls, count(DISTINCT "Country") AS d FROM city_temperatures
    UNION ALL SELECT 'city_temperatures' AS t, 'Latitude' AS c, count(*) AS n, count(*) FILTER (WHERE "Latitude" IS NULL) AS nulls, count(DISTINCT "Latitude") AS d FROM city_temperatures
    UNION ALL SELECT 'city_temperatures' AS t, 'Longitude' AS c, count(*) AS n, count(*) FILTER (WHERE "Longitude" IS NULL) AS nulls, count(DISTINCT "Longitude") AS d FROM city_temperatures
)
SELECT t AS "table", c AS "column", CAST(n AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, CAST(d AS BIGINT) AS distinct_values FROM profile
