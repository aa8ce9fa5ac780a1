, monthly AS (
    SELECT i94cit, i94yr, i94mon, count(*) AS n FROM arrivals GROUP BY 1, 2, 3
)
SELECT m.i94cit, m.i94yr, m.i94mon, CAST(m.n AS BIGINT) AS arrivals,
    CAST(coalesce(p.n, 0) AS BIGINT) AS prev_arrivals,
    CAST(m.n - coalesce(p.n, 0) AS BIGINT) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.i94cit = m.i94cit AND p.i94yr * 12 + p.i94mon = m.i94yr * 12 + m.i94mon - 1
