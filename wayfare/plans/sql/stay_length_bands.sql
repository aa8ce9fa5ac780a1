SELECT visatype,
    CASE
        WHEN depdate - arrdate <= 7 THEN '0-7'
        WHEN depdate - arrdate <= 30 THEN '8-30'
        WHEN depdate - arrdate <= 90 THEN '31-90'
        WHEN depdate - arrdate <= 180 THEN '91-180'
        ELSE '181+'
    END AS band,
    CAST(count(*) AS BIGINT) AS stays
FROM arrivals
WHERE depdate IS NOT NULL AND depdate >= arrdate
GROUP BY 1, 2
