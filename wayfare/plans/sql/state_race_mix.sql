, demo AS (
    SELECT * FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
), totals AS (
    SELECT state_code, sum(tp) AS total FROM (
        SELECT state_code, city, max(CAST(total_population AS BIGINT)) AS tp FROM demo GROUP BY 1, 2
    ) GROUP BY 1
), races AS (
    SELECT state_code, race, sum(CAST(count AS BIGINT)) AS residents FROM demo GROUP BY 1, 2
)
SELECT r.state_code, r.race, CAST(r.residents AS BIGINT) AS residents,
    CASE WHEN t.total IS NULL OR t.total = 0 OR r.residents IS NULL THEN NULL ELSE r.residents / t.total END AS share
FROM races r LEFT JOIN totals t ON r.state_code = t.state_code
