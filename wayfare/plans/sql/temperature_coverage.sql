SELECT Country AS country,
    CAST(count(DISTINCT (City, Latitude, Longitude)) AS BIGINT) AS places,
    CAST(count(AverageTemperature) AS BIGINT) AS readings,
    CAST(count(*) FILTER (WHERE AverageTemperature IS NULL) AS BIGINT) AS missing,
    min(dt) FILTER (WHERE AverageTemperature IS NOT NULL) AS first_date,
    max(dt) FILTER (WHERE AverageTemperature IS NOT NULL) AS last_date
FROM city_temperatures GROUP BY 1
