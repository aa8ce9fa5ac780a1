SELECT City AS city, Latitude AS latitude, Longitude AS longitude, CAST(month(dt) AS INTEGER) AS month,
    CAST(count(AverageTemperature) AS BIGINT) AS readings, avg(AverageTemperature) AS mean_temperature
FROM city_temperatures GROUP BY 1, 2, 3, 4
