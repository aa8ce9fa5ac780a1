SELECT CAST(dt AS TIMESTAMP) AS date, AverageTemperature AS avg_temperature,
    AverageTemperatureUncertainty AS avg_temperature_uncertainty, City AS city, Country AS country,
    Latitude AS latitude, Longitude AS longitude
FROM city_temperatures
