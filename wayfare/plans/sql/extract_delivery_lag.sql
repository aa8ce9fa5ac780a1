, lagged AS (
    SELECT extract_file, CAST(received_at AS DATE) - (DATE '1960-01-01' + CAST(arrdate AS INTEGER)) AS lag FROM arrival_records
)
SELECT extract_file, CAST(count(*) AS BIGINT) AS rows, CAST(max(lag) AS BIGINT) AS max_lag_days, avg(lag) AS avg_lag_days,
    CAST(count(*) FILTER (WHERE lag > 60) AS BIGINT) AS late_rows
FROM lagged GROUP BY 1
