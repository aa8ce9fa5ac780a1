SELECT iso_region, CAST(count(*) AS BIGINT) AS airports,
    min(elevation_ft) AS min_elevation_ft, max(elevation_ft) AS max_elevation_ft,
    (SELECT x.ident FROM airport_listing x WHERE x.iso_region = a.iso_region AND x.elevation_ft IS NOT NULL
     ORDER BY x.elevation_ft DESC, x.ident COLLATE "binary" ASC LIMIT 1) AS highest_ident
FROM airport_listing a GROUP BY iso_region
