, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY received_at DESC, extract_file DESC) AS rn FROM arrival_records
), outcomes AS (
    SELECT CASE
        WHEN rn > 1 THEN 'superseded'
        WHEN i94addr IS NULL THEN 'null_state'
        WHEN i94addr NOT IN (SELECT code FROM state_codes) THEN 'unknown_state'
        WHEN i94cit IS NULL THEN 'null_citizenship'
        WHEN CAST(round_even(i94cit, 0) AS INTEGER) NOT IN (SELECT code FROM country_codes) THEN 'unknown_citizenship'
        ELSE 'loaded' END AS item
    FROM ranked
), items AS (
    SELECT unnest(['superseded', 'null_state', 'unknown_state', 'null_citizenship', 'unknown_citizenship', 'loaded']) AS item
)
SELECT i.item, CAST(count(o.item) AS BIGINT) AS rows FROM items i LEFT JOIN outcomes o ON i.item = o.item GROUP BY i.item
UNION ALL SELECT 'source', count(*) FROM arrival_records
