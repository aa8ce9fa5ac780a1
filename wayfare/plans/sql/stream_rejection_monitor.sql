SELECT extract_file,
    CASE
        WHEN i94addr IS NULL THEN 'null_state'
        WHEN i94addr NOT IN (SELECT code FROM state_codes) THEN 'unknown_state'
        WHEN i94cit IS NULL THEN 'null_citizenship'
        WHEN CAST(round_even(i94cit, 0) AS INTEGER) NOT IN (SELECT code FROM country_codes) THEN 'unknown_citizenship'
        ELSE 'ok'
    END AS reason,
    CAST(count(*) AS BIGINT) AS rows
FROM arrival_records GROUP BY 1, 2
