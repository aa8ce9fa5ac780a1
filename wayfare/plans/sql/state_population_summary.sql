, demo AS (
    SELECT * FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
), cities AS (
    SELECT state_code, city, max(CAST(total_population AS BIGINT)) AS tp, max(CAST(foreign_born AS BIGINT)) AS fb,
        max(CAST(median_age AS DOUBLE)) AS age
    FROM demo GROUP BY 1, 2
)
SELECT c.state_code, s.state, CAST(count(*) AS BIGINT) AS cities, CAST(sum(tp) AS BIGINT) AS total_population,
    CAST(sum(fb) AS BIGINT) AS foreign_born,
    CASE WHEN sum(tp) IS NULL OR sum(tp) = 0 OR sum(fb) IS NULL THEN NULL ELSE sum(fb) / sum(tp) END AS foreign_born_share,
    avg(age) AS avg_median_age
FROM cities c LEFT JOIN state_codes s ON c.state_code = s.code
GROUP BY c.state_code, s.state
