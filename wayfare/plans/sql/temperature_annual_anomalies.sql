, years AS (
    SELECT City, Latitude, Longitude, year(dt) AS y, avg(AverageTemperature) AS m
    FROM city_temperatures WHERE AverageTemperature IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT month(dt)) = 12
), base AS (
    SELECT City, Latitude, Longitude, avg(m) AS b FROM years WHERE y BETWEEN 1951 AND 1980 GROUP BY 1, 2, 3
)
SELECT y.City AS city, y.Latitude AS latitude, y.Longitude AS longitude, CAST(y.y AS INTEGER) AS year,
    y.m AS annual_mean, y.m - b.b AS anomaly
FROM years y LEFT JOIN base b USING (City, Latitude, Longitude)
