SELECT status, CAST(count(*) AS BIGINT) AS arrivals FROM statused GROUP BY status
