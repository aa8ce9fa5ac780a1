SELECT iso_country, type, CAST(count(*) AS BIGINT) AS airports, CAST(count(iata_code) AS BIGINT) AS with_iata,
    avg(elevation_ft) AS avg_elevation_ft
FROM airport_listing GROUP BY 1, 2
