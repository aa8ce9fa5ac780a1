SELECT c.code, c.country,
    CAST((SELECT count(*) FROM arrivals a WHERE a.i94cit = c.code) AS BIGINT) AS by_citizenship,
    CAST((SELECT count(*) FROM arrivals a WHERE a.i94res = c.code) AS BIGINT) AS by_residence
FROM country_codes c
WHERE c.code IN (SELECT i94cit FROM arrivals) OR c.code IN (SELECT i94res FROM arrivals)
