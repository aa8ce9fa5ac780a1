, years AS (
    SELECT City, Latitude, Longitude, CAST(year(dt) AS DOUBLE) AS x, avg(AverageTemperature) AS y
    FROM city_temperatures WHERE AverageTemperature IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT month(dt)) = 12
),
plain AS (
    SELECT City, Latitude, Longitude, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM years GROUP BY ALL HAVING count(*) >= 20
),
shifted AS (  -- per candidate year, the deviations of y and of the shift from their own lines
    SELECT c.City, c.Latitude, c.Longitude, c.x AS candidate, p.n, y.x, y.y - p.a - p.b * y.x AS dy, CAST(y.x >= c.x AS INTEGER) AS s
    FROM years c JOIN plain p USING (City, Latitude, Longitude) JOIN years y USING (City, Latitude, Longitude)
),
lines AS (
    SELECT City, Latitude, Longitude, candidate, regr_slope(s, x) AS sb, regr_intercept(s, x) AS sa
    FROM shifted GROUP BY ALL HAVING sum(s) >= 10 AND count(*) - sum(s) >= 10
),
fits AS (
    SELECT City, Latitude, Longitude, candidate, n, sum(dy * dy) AS s0,
        sum(dy * (s - sa - sb * x)) / sum((s - sa - sb * x) ** 2) AS shift, sum(dy * (s - sa - sb * x)) ** 2 / sum((s - sa - sb * x) ** 2) AS gain
    FROM shifted JOIN lines USING (City, Latitude, Longitude, candidate) GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY City, Latitude, Longitude ORDER BY gain DESC, candidate) AS place FROM fits)
SELECT City AS city, Latitude AS latitude, Longitude AS longitude,
    CASE WHEN s0 >= 1e-9 THEN CAST(candidate AS INTEGER) END AS break_year,
    CASE WHEN s0 >= 1e-9 THEN shift END AS shift, CASE WHEN s0 >= 1e-9 THEN gain / s0 END AS strength,
    s0 >= 1e-9 AND gain * (n - 3) > 15 * (s0 - gain) AS is_break
FROM best WHERE place = 1
