SELECT CAST(count(*) AS BIGINT) AS count, a.i94mode, m.mode
FROM arrivals a JOIN mode_codes m ON a.i94mode = m.code
GROUP BY a.i94mode, m.mode
ORDER BY count DESC, a.i94mode ASC
