SELECT i94yr, i94mon, CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals
GROUP BY ROLLUP (i94yr, i94mon)
