, air AS (SELECT * FROM arrivals WHERE i94mode = 1 AND airline IS NOT NULL)
SELECT airline, i94yr, i94mon, CAST(count(*) AS BIGINT) AS passengers,
    CAST(count(DISTINCT CASE WHEN fltno IS NOT NULL THEN fltno || '|' || CAST(arrdate AS VARCHAR) || '|' || coalesce(i94port, '<null>') END) AS BIGINT) AS flights
FROM air GROUP BY 1, 2, 3
