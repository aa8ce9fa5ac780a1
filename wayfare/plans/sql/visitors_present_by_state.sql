SELECT s.i94addr, d.day,
       count(*) FILTER (v.departure_date >= d.day AND v.departure_date >= v.arrival_date) AS present,
       count(*) FILTER (v.arrival_date IS NOT NULL AND v.departure_date IS NULL) AS no_departure
FROM (SELECT DISTINCT i94addr FROM dated) s
CROSS JOIN (
    SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS day FROM dated
) d
LEFT JOIN dated v ON v.i94addr = s.i94addr AND v.arrival_date <= d.day
GROUP BY s.i94addr, d.day
