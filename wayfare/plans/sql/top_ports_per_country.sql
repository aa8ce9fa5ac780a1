, per AS (
    SELECT i94cit, i94port, count(*) AS n FROM arrivals WHERE i94port IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY i94cit ORDER BY n DESC, i94port ASC) AS rk FROM per
)
SELECT r.i94cit, c.country, CAST(rk AS INTEGER) AS rank, r.i94port, CAST(n AS BIGINT) AS arrivals
FROM ranked r LEFT JOIN country_codes c ON r.i94cit = c.code
WHERE rk <= 3
