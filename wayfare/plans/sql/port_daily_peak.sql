, daily AS (
    SELECT i94port, arrival_date, count(*) AS n FROM dated WHERE i94port IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY i94port, year(arrival_date), month(arrival_date) ORDER BY n DESC, arrival_date) AS rk,
        sum(n) OVER (PARTITION BY i94port, year(arrival_date), month(arrival_date)) AS total
    FROM daily
)
SELECT i94port, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
    arrival_date AS peak_date, CAST(n AS BIGINT) AS peak_arrivals, CAST(total AS BIGINT) AS month_arrivals,
    n / total AS peak_share
FROM ranked WHERE rk = 1
