, cities AS (
    SELECT state_code, city, max(CAST(total_population AS BIGINT)) AS tp, max(CAST(foreign_born AS BIGINT)) AS fb
    FROM city_demographics GROUP BY 1, 2
), per_state AS (
    SELECT state_code, CAST(sum(tp) AS BIGINT) AS city_population, CAST(sum(fb) AS BIGINT) AS foreign_born FROM cities GROUP BY 1
), temps AS (
    SELECT upper(trim(Country)) AS k, month(dt) AS m, avg(AverageTemperature) AS t
    FROM city_temperatures WHERE AverageTemperature IS NOT NULL GROUP BY 1, 2
)
SELECT s.cicid, s.i94yr, s.i94mon, CAST(s.arrival_date AS DATE) AS arrival_date, CAST(s.departure_date AS DATE) AS departure_date,
    s.status AS stay_status, c.country AS citizenship, r.country AS residence, p.port,
    CASE WHEN strpos(p.port, ', ') > 0 THEN trim(regexp_extract(p.port, '^(.*), (.*)$', 2)) END AS port_region,
    m.mode, a.state, v.type AS visa, s.visatype, d.city_population, d.foreign_born, t.t AS residence_temperature
FROM statused s
LEFT JOIN country_codes c ON s.i94cit = c.code
LEFT JOIN country_codes r ON s.i94res = r.code
LEFT JOIN port_codes p ON s.i94port = p.code
LEFT JOIN mode_codes m ON s.i94mode = m.code
LEFT JOIN state_codes a ON s.i94addr = a.code
LEFT JOIN visa_codes v ON s.i94visa = v.code
LEFT JOIN per_state d ON s.i94addr = d.state_code
LEFT JOIN temps t ON upper(trim(r.country)) = t.k AND s.i94mon = t.m
