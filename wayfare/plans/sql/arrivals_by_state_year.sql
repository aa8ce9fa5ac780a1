SELECT a.i94addr, s.state, a.i94yr, CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals a LEFT JOIN state_codes s ON a.i94addr = s.code
GROUP BY a.i94addr, s.state, a.i94yr
