, o AS (
    SELECT 'arrival_records.i94cit' AS child, CAST(i94cit AS VARCHAR) AS v FROM arrival_records
        WHERE i94cit IS NOT NULL AND i94cit NOT IN (SELECT CAST(code AS DOUBLE) FROM country_codes)
    UNION ALL SELECT 'arrival_records.i94res', CAST(i94res AS VARCHAR) FROM arrival_records
        WHERE i94res IS NOT NULL AND i94res NOT IN (SELECT CAST(code AS DOUBLE) FROM country_codes)
    UNION ALL SELECT 'arrival_records.i94port', i94port FROM arrival_records
        WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM port_codes)
    UNION ALL SELECT 'arrival_records.i94mode', CAST(i94mode AS VARCHAR) FROM arrival_records
        WHERE i94mode IS NOT NULL AND i94mode NOT IN (SELECT CAST(code AS DOUBLE) FROM mode_codes)
    UNION ALL SELECT 'arrival_records.i94addr', i94addr FROM arrival_records
        WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT code FROM state_codes)
    UNION ALL SELECT 'arrival_records.i94visa', CAST(i94visa AS VARCHAR) FROM arrival_records
        WHERE i94visa IS NOT NULL AND i94visa NOT IN (SELECT CAST(code AS DOUBLE) FROM visa_codes)
    UNION ALL SELECT 'city_demographics.state_code', state_code FROM city_demographics
        WHERE state_code IS NOT NULL AND state_code NOT IN (SELECT code FROM state_codes)
), refs AS (
    SELECT unnest(['arrival_records.i94cit', 'arrival_records.i94res', 'arrival_records.i94port', 'arrival_records.i94mode',
                   'arrival_records.i94addr', 'arrival_records.i94visa', 'city_demographics.state_code']) AS child
)
SELECT r.child, CAST(count(o.v) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT o.v) AS BIGINT) AS orphan_values
FROM refs r LEFT JOIN o ON r.child = o.child GROUP BY r.child
