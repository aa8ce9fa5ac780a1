, files AS (SELECT file_name FROM label_files ORDER BY file_name COLLATE "binary" LIMIT 2),
old_file AS (SELECT min(file_name) AS f FROM files),
new_file AS (SELECT max(file_name) AS f FROM files),
lists AS (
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
),
latest AS (
    SELECT file_name, list, code, arg_max(label, line_no) AS label FROM lists WHERE list IS NOT NULL GROUP BY 1, 2, 3
)
SELECT n.list, n.code, o.label AS old_label, n.label AS new_label,
    CASE WHEN o.label IS NULL THEN 'added' WHEN o.label <> n.label THEN 'changed' ELSE 'same' END AS status
FROM latest n LEFT JOIN latest o ON o.list = n.list AND o.code = n.code AND o.file_name = (SELECT f FROM old_file)
WHERE n.file_name = (SELECT f FROM new_file)
