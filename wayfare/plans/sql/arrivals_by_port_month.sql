SELECT a.i94port, p.port, a.i94yr, a.i94mon, CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals a LEFT JOIN port_codes p ON a.i94port = p.code
WHERE a.i94port IS NOT NULL
GROUP BY a.i94port, p.port, a.i94yr, a.i94mon
