, lists AS (
    SELECT file_name,
        CASE
            WHEN kind = 'value' AND lower(section) = 'i94cntyl' THEN 'country'
            WHEN kind = 'value' AND lower(section) = '$i94prtl' THEN 'port'
            WHEN kind = 'value' AND lower(section) = 'i94model' THEN 'mode'
            WHEN kind = 'value' AND lower(section) = 'i94addrl' THEN 'state'
            WHEN kind = 'comment' AND upper(section) LIKE '%VISA%' THEN 'visa'
        END AS list,
        CASE WHEN (kind = 'value' AND lower(section) IN ('$i94prtl', 'i94addrl')) THEN code
            ELSE CAST(CAST(code AS INTEGER) AS VARCHAR) END AS code,
        label, line_no
    FROM label_entries
), per_file AS (
    SELECT file_name, list, code, arg_max(label, line_no) AS label FROM lists WHERE list IS NOT NULL GROUP BY 1, 2, 3
)
SELECT list, code, arg_max(label, file_name) AS label, max(file_name) AS file_name FROM per_file GROUP BY list, code
