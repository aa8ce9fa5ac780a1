SELECT i94cit, CAST(count(*) AS BIGINT) AS arrivals,
    CAST(count(*) FILTER (WHERE depdate IS NOT NULL AND depdate >= arrdate) AS BIGINT) AS stays,
    avg(depdate - arrdate) FILTER (WHERE depdate IS NOT NULL AND depdate >= arrdate) AS avg_stay_days,
    CAST(max(depdate - arrdate) FILTER (WHERE depdate IS NOT NULL AND depdate >= arrdate) AS BIGINT) AS max_stay_days
FROM arrivals GROUP BY i94cit
