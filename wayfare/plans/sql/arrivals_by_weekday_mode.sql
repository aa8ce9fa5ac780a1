SELECT CAST(isodow(arrival_date) AS INTEGER) AS weekday, i94mode, CAST(count(*) AS BIGINT) AS arrivals
FROM dated GROUP BY 1, 2
