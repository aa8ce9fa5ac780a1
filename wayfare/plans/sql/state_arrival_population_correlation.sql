, demo AS (
    SELECT * FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
), cities AS (
    SELECT state_code, city, max(CAST(total_population AS BIGINT)) AS tp FROM demo GROUP BY 1, 2
), per_state AS (
    SELECT state_code, sum(tp) AS pop,
        (SELECT count(*) FROM arrivals a WHERE a.i94addr = c.state_code) AS arr
    FROM cities c GROUP BY 1
)
SELECT CAST(count(*) AS BIGINT) AS states,
    CASE WHEN count(*) >= 2 AND var_pop(arr) > 0 AND var_pop(pop) > 0 THEN corr(arr, pop) END AS correlation
FROM per_state WHERE pop IS NOT NULL
