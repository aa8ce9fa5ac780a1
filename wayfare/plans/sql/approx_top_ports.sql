, per AS (SELECT i94port, count(*) AS n FROM arrivals WHERE i94port IS NOT NULL GROUP BY 1)
SELECT i94port, CAST(n AS BIGINT) AS arrivals_estimate FROM per
WHERE n >= 0.01 * (SELECT sum(n) FROM per)
