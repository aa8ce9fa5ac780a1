, t AS (
    SELECT City, Latitude, Longitude, dt, AverageTemperature AS v, year(dt) * 12 + month(dt) AS m
    FROM city_temperatures
), nb AS (
    SELECT t.*,
        (SELECT max(x.m) FROM t x WHERE x.City = t.City AND x.Latitude = t.Latitude AND x.Longitude = t.Longitude
            AND x.m < t.m AND x.v IS NOT NULL) AS bm,
        (SELECT min(x.m) FROM t x WHERE x.City = t.City AND x.Latitude = t.Latitude AND x.Longitude = t.Longitude
            AND x.m > t.m AND x.v IS NOT NULL) AS am
    FROM t
), vals AS (
    SELECT nb.*,
        (SELECT any_value(x.v) FROM t x WHERE x.City = nb.City AND x.Latitude = nb.Latitude AND x.Longitude = nb.Longitude AND x.m = nb.bm AND x.v IS NOT NULL) AS bv,
        (SELECT any_value(x.v) FROM t x WHERE x.City = nb.City AND x.Latitude = nb.Latitude AND x.Longitude = nb.Longitude AND x.m = nb.am AND x.v IS NOT NULL) AS av
    FROM nb
)
SELECT City AS city, Latitude AS latitude, Longitude AS longitude, dt AS date,
    CASE WHEN v IS NOT NULL THEN v WHEN bm IS NOT NULL AND am IS NOT NULL THEN bv + (av - bv) * (m - bm) / (am - bm) END AS avg_temperature,
    (v IS NULL AND bm IS NOT NULL AND am IS NOT NULL) AS filled
FROM vals
