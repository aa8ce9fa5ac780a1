, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY received_at DESC, extract_file DESC) AS rn FROM arrival_records
), outcomes AS (
    SELECT * EXCLUDE (rn), CASE
        WHEN rn > 1 THEN 'superseded'
        WHEN i94addr IS NULL THEN 'null_state'
        WHEN i94addr NOT IN (SELECT code FROM state_codes) THEN 'unknown_state'
        WHEN i94cit IS NULL THEN 'null_citizenship'
        WHEN CAST(round_even(i94cit, 0) AS INTEGER) NOT IN (SELECT code FROM country_codes) THEN 'unknown_citizenship'
        ELSE 'loaded' END AS reason
    FROM ranked
)
SELECT * FROM outcomes WHERE reason <> 'loaded'
