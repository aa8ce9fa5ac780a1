, checks AS (
    SELECT 'immigration.cicid' AS c, count(*) FILTER (WHERE cicid IS NULL) AS n FROM arrivals
    UNION ALL SELECT 'demographics.race', count(*) FILTER (WHERE race IS NULL)
        FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
    UNION ALL SELECT 'i94address.code', count(*) FILTER (WHERE code IS NULL) FROM state_codes
    UNION ALL SELECT 'i94country.code', count(*) FILTER (WHERE code IS NULL) FROM country_codes
    UNION ALL SELECT 'i94port.code', count(*) FILTER (WHERE code IS NULL) FROM port_codes
    UNION ALL SELECT 'i94mode.code', count(*) FILTER (WHERE code IS NULL) FROM mode_codes
    UNION ALL SELECT 'i94visa.code', count(*) FILTER (WHERE code IS NULL) FROM visa_codes
)
SELECT c AS "check", CAST(0 AS BIGINT) AS expected, CAST(n AS BIGINT) AS actual, n = 0 AS passed FROM checks
