SELECT i94addr, i94mode, i94visa,
    CAST(GROUPING(i94addr, i94mode, i94visa) AS INTEGER) AS level,
    CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals
GROUP BY CUBE (i94addr, i94mode, i94visa)
