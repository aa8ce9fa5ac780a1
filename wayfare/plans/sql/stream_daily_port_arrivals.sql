SELECT i94port, DATE '1960-01-01' + CAST(round_even(arrdate, 0) AS INTEGER) AS arrival_date, CAST(count(*) AS BIGINT) AS arrivals
FROM current_records WHERE i94port IS NOT NULL GROUP BY 1, 2
