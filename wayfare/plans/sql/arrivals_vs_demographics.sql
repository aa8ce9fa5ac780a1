, demo AS (
    SELECT * FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
), cities AS (
    SELECT state_code, city, max(CAST(total_population AS BIGINT)) AS tp, max(CAST(foreign_born AS BIGINT)) AS fb
    FROM demo GROUP BY 1, 2
), per_state AS (
    SELECT state_code, count(*) AS cities, sum(tp) AS city_population, sum(fb) AS foreign_born FROM cities GROUP BY 1
)
SELECT p.state_code, CAST(p.cities AS BIGINT) AS cities, CAST(p.city_population AS BIGINT) AS city_population,
    CAST(p.foreign_born AS BIGINT) AS foreign_born,
    CAST((SELECT count(*) FROM arrivals a WHERE a.i94addr = p.state_code) AS BIGINT) AS arrivals,
    CASE WHEN p.city_population > 0
        THEN (SELECT count(*) FROM arrivals a WHERE a.i94addr = p.state_code) * 1000.0 / p.city_population END AS arrivals_per_1000
FROM per_state p
