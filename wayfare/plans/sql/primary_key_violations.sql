, a AS (SELECT count(*) AS n FROM arrival_records WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(*) > 1),
d AS (SELECT count(*) AS n FROM city_demographics WHERE state_code IS NOT NULL AND city IS NOT NULL AND race IS NOT NULL
      GROUP BY state_code, city, race HAVING count(*) > 1),
p AS (SELECT count(*) AS n FROM airport_listing WHERE ident IS NOT NULL GROUP BY ident HAVING count(*) > 1),
t AS (SELECT count(*) AS n FROM city_temperatures WHERE dt IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL AND City IS NOT NULL
      GROUP BY dt, Latitude, Longitude, City HAVING count(*) > 1)
SELECT 'arrival_records' AS "table", CAST(count(*) AS BIGINT) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM a
UNION ALL SELECT 'city_demographics', count(*), coalesce(sum(n - 1), 0) FROM d
UNION ALL SELECT 'airport_listing', count(*), coalesce(sum(n - 1), 0) FROM p
UNION ALL SELECT 'city_temperatures', count(*), coalesce(sum(n - 1), 0) FROM t
