, parts AS (
    SELECT code, CASE WHEN strpos(port, ', ') > 0 THEN trim(regexp_extract(port, '^(.*), (.*)$', 2)) END AS region
    FROM port_codes
)
SELECT p.region AS port_region, a.i94addr, CAST(count(*) AS BIGINT) AS arrivals,
    coalesce(p.region = a.i94addr, false) AS same_state
FROM arrivals a LEFT JOIN parts p ON a.i94port = p.code
WHERE a.i94port IS NOT NULL
GROUP BY 1, 2
