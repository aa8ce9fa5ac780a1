, per AS (SELECT i94cit, admnum, count(*) AS n FROM arrivals GROUP BY 1, 2)
SELECT i94cit, CAST(sum(n) AS BIGINT) AS arrivals, CAST(count(admnum) AS BIGINT) AS travellers,
    CAST(count(*) FILTER (WHERE admnum IS NOT NULL AND n >= 2) AS BIGINT) AS returning,
    count(*) FILTER (WHERE admnum IS NOT NULL AND n >= 2) / count(admnum) AS returning_share
FROM per GROUP BY i94cit
