, daily AS (
    SELECT i94port, arrival_date, count(*) AS n FROM dated WHERE i94port IS NOT NULL GROUP BY 1, 2
)
SELECT d.i94port, d.arrival_date, CAST(d.n AS BIGINT) AS arrivals,
    CAST((SELECT sum(x.n) FROM daily x WHERE x.i94port = d.i94port
          AND x.arrival_date BETWEEN d.arrival_date - 6 AND d.arrival_date) AS BIGINT) AS arrivals_7d
FROM daily d
