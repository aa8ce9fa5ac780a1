, years AS (
    SELECT City, Latitude, Longitude, year(dt) AS y, avg(AverageTemperature) AS m
    FROM city_temperatures WHERE AverageTemperature IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT month(dt)) = 12
)
SELECT City AS city, Latitude AS latitude, Longitude AS longitude, CAST(count(*) AS BIGINT) AS years,
    CASE WHEN count(*) >= 2 THEN 100 * regr_slope(m, y) END AS slope_per_century
FROM years WHERE y >= 1900 GROUP BY 1, 2, 3
