, per AS (
    SELECT a.i94res, c.country, a.i94mon, count(*) AS n
    FROM arrivals a LEFT JOIN country_codes c ON a.i94res = c.code
    GROUP BY 1, 2, 3
), temps AS (
    SELECT upper(trim(Country)) AS k, month(dt) AS m, avg(AverageTemperature) AS t
    FROM city_temperatures WHERE AverageTemperature IS NOT NULL GROUP BY 1, 2
)
SELECT p.i94res, p.country, p.i94mon, CAST(p.n AS BIGINT) AS arrivals, t.t AS avg_temperature
FROM per p LEFT JOIN temps t ON upper(trim(p.country)) = t.k AND p.i94mon = t.m
