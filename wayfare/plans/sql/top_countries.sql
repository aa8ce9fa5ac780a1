SELECT CAST(count(*) AS BIGINT) AS num, a.i94cit, c.country
FROM arrivals a JOIN country_codes c ON a.i94cit = c.code
GROUP BY a.i94cit, c.country
ORDER BY num DESC, a.i94cit ASC
LIMIT 5
