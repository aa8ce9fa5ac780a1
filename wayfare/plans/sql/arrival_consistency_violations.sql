, rules AS (
    SELECT cicid, 'departure_before_arrival' AS rule FROM dated WHERE depdate < arrdate
    UNION ALL SELECT cicid, 'age_out_of_range' FROM dated WHERE i94bir < 0 OR i94bir > 120
    UNION ALL SELECT cicid, 'birth_year_mismatch' FROM dated WHERE abs(i94yr - i94bir - biryear) > 1
    UNION ALL SELECT cicid, 'arrival_month_mismatch' FROM dated
        WHERE year(arrival_date) <> i94yr OR month(arrival_date) <> i94mon
    UNION ALL SELECT cicid, 'bad_admitted_until' FROM dated
        WHERE dtaddto IS NOT NULL AND dtaddto <> 'D/S' AND admitted_until IS NULL
)
SELECT cicid, rule FROM rules
