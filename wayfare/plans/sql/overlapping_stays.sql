, stays AS (SELECT cicid, admnum, arrdate, depdate FROM arrivals WHERE depdate >= arrdate),
pairs AS (
    SELECT a.cicid, a.admnum, a.arrdate, a.depdate, b.cicid AS other, b.arrdate AS since, b.depdate AS until
    FROM stays a JOIN stays b ON a.admnum = b.admnum AND a.cicid <> b.cicid AND a.arrdate < b.depdate AND b.arrdate < a.depdate
),
nights AS (
    SELECT DISTINCT cicid, unnest(range(greatest(arrdate, since), least(depdate, until))) AS night FROM pairs
)
SELECT cicid, admnum, CAST(count(*) AS BIGINT) AS clashes,
    CAST((SELECT count(*) FROM nights n WHERE n.cicid = p.cicid) AS BIGINT) AS shared_nights
FROM pairs p GROUP BY cicid, admnum
