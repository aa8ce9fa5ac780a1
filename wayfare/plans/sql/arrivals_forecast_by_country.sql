SELECT i94cit, CAST(m // 12 AS INTEGER) AS i94yr, CAST(m % 12 + 1 AS INTEGER) AS i94mon, forecast, history_mean
FROM (
    SELECT g.i94cit, median(coalesce(c.y, 0)) AS forecast, avg(coalesce(c.y, 0)) AS history_mean, any_value(g.last) AS last
    FROM (
        SELECT i94cit, last, unnest(range(first, last + 1)) AS m
        FROM (SELECT i94cit, min(i94yr * 12 + i94mon - 1) AS first FROM arrivals GROUP BY i94cit),
             (SELECT max(i94yr * 12 + i94mon - 1) AS last FROM arrivals)
    ) g
    LEFT JOIN (SELECT i94cit, i94yr * 12 + i94mon - 1 AS m, count(*) AS y FROM arrivals GROUP BY ALL) c
        ON c.i94cit = g.i94cit AND c.m = g.m
    GROUP BY g.i94cit
), LATERAL (SELECT unnest([last + 1, last + 2, last + 3]) AS m)
