SELECT i94yr, i94mon, CAST(count(*) AS BIGINT) AS rows FROM arrivals GROUP BY 1, 2
