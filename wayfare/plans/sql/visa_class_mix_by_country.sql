SELECT i94cit,
    CAST(count(*) FILTER (WHERE i94visa = 1) AS BIGINT) AS business,
    CAST(count(*) FILTER (WHERE i94visa = 2) AS BIGINT) AS pleasure,
    CAST(count(*) FILTER (WHERE i94visa = 3) AS BIGINT) AS student,
    CAST(count(*) AS BIGINT) AS total
FROM arrivals GROUP BY i94cit
