SELECT s.i94cit, c.country,
    CAST(count(*) FILTER (WHERE status IN ('overstayed', 'within_limit')) AS BIGINT) AS assessed,
    CAST(count(*) FILTER (WHERE status = 'overstayed') AS BIGINT) AS overstayed,
    CASE WHEN count(*) FILTER (WHERE status IN ('overstayed', 'within_limit')) = 0 THEN NULL
        ELSE count(*) FILTER (WHERE status = 'overstayed') / count(*) FILTER (WHERE status IN ('overstayed', 'within_limit')) END AS rate
FROM statused s LEFT JOIN country_codes c ON s.i94cit = c.code
GROUP BY s.i94cit, c.country
