, demo AS (
    SELECT * FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
), cities AS (
    SELECT state_code, city, max(CAST(total_population AS BIGINT)) AS tp, max(CAST(foreign_born AS BIGINT)) AS fb
    FROM demo GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY fb DESC, state_code COLLATE "binary", city COLLATE "binary") AS INTEGER) AS rank,
    city, state_code, CAST(fb AS BIGINT) AS foreign_born, CAST(tp AS BIGINT) AS total_population
FROM cities WHERE fb IS NOT NULL
ORDER BY rank
LIMIT 10
