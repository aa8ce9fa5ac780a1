SELECT
    CASE
        WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown'
        WHEN i94bir >= 90 THEN '90+'
        ELSE CAST(CAST(floor(i94bir / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(i94bir / 10) * 10 + 9 AS INTEGER) AS VARCHAR)
    END AS age_band,
    coalesce(gender, 'unknown') AS gender,
    CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals GROUP BY 1, 2
