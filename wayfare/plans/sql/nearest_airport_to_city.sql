, places AS (
    SELECT DISTINCT City, Latitude, Longitude FROM city_temperatures
), located AS (
    SELECT *,
        CASE WHEN regexp_extract(upper(trim(Latitude)), '^([0-9]+(\.[0-9]*)?)[NSEW]$', 1) <> ''
            THEN CAST(regexp_extract(upper(trim(Latitude)), '^([0-9]+(\.[0-9]*)?)[NSEW]$', 1) AS DOUBLE)
                 * CASE WHEN upper(trim(Latitude)) LIKE '%S' OR upper(trim(Latitude)) LIKE '%W' THEN -1 ELSE 1 END END AS plat,
        CASE WHEN regexp_extract(upper(trim(Longitude)), '^([0-9]+(\.[0-9]*)?)[NSEW]$', 1) <> ''
            THEN CAST(regexp_extract(upper(trim(Longitude)), '^([0-9]+(\.[0-9]*)?)[NSEW]$', 1) AS DOUBLE)
                 * CASE WHEN upper(trim(Longitude)) LIKE '%S' OR upper(trim(Longitude)) LIKE '%W' THEN -1 ELSE 1 END END AS plon
    FROM places
), fields AS (
    SELECT ident,
        CAST(regexp_extract(coordinates, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS alat,
        CAST(regexp_extract(coordinates, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 2) AS DOUBLE) AS alon
    FROM airport_listing
    WHERE type <> 'closed'
      AND regexp_matches(coordinates, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$')
), pairs AS (
    SELECT l.City, l.Latitude, l.Longitude, f.ident,
        2 * 6371.0088 * asin(least(1.0, sqrt(
            pow(sin((radians(f.alat) - radians(l.plat)) / 2), 2)
            + cos(radians(l.plat)) * cos(radians(f.alat)) * pow(sin((radians(f.alon) - radians(l.plon)) / 2), 2)))) AS d
    FROM located l, fields f
    WHERE l.plat IS NOT NULL AND l.plon IS NOT NULL
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY City, Latitude, Longitude ORDER BY d, ident COLLATE "binary") AS rk FROM pairs
    ) WHERE rk = 1
)
SELECT p.City AS city, p.Latitude AS latitude, p.Longitude AS longitude, b.ident, b.d AS distance_km
FROM places p LEFT JOIN best b ON p.City = b.City AND p.Latitude = b.Latitude AND p.Longitude = b.Longitude
