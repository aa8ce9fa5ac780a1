-- Code lists of the base label file and the loaded arrivals, as DuckDB CTEs.
WITH
label_parts AS (
    SELECT file_name, string_split(regexp_replace(content, '\r$', ''), chr(10)) AS parts
    FROM label_files
),
label_pieces AS (
    SELECT file_name, len(parts) AS n, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS piece
    FROM label_parts
),
label_line AS (
    SELECT file_name, CAST(line_no AS INTEGER) AS line_no, regexp_replace(piece, '\r$', '') AS value
    FROM label_pieces
    WHERE NOT (line_no = n AND piece = '')
),
label_opened AS (
    SELECT *,
        CASE
            WHEN regexp_matches(value, '^\s*(?i:value)\s+\S') THEN 'value|' || regexp_extract(value, '^\s*(?i:value)\s+(\S+)', 1)
            WHEN regexp_matches(value, '^\s*/\*\s*\S') THEN 'comment|' || regexp_extract(value, '^\s*/\*\s*(\S+)', 1)
        END AS opener
    FROM label_line
),
label_sectioned AS (
    SELECT file_name, line_no, value,
        last_value(opener IGNORE NULLS) OVER (
            PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS sec
    FROM label_opened
),
label_candidates AS (
    SELECT file_name, line_no, value,
        split_part(sec, '|', 1) AS kind,
        substr(sec, strpos(sec, '|') + 1) AS section
    FROM label_sectioned
    WHERE sec IS NOT NULL
),
label_entries AS (
    SELECT file_name, section, kind, line_no,
        trim(regexp_extract(value, '^\s*([0-9]+|''[^'']*'')', 1), '''') AS code,
        regexp_replace(
            replace(
                CASE WHEN kind = 'value'
                    THEN regexp_extract(value, '^\s*([0-9]+|''[^'']*'')[ \t]*=[ \t]*''((?:[^'']|'''')*)''\s*(?:;\s*)?$', 2)
                    ELSE regexp_extract(value, '^\s*([0-9]+|''[^'']*'')[ \t]*=[ \t]*(.*?)\s*(?:;\s*)?$', 2)
                END, '''''', ''''),
            '^[ \t]+|[ \t]+$', '', 'g') AS label
    FROM label_candidates
    WHERE (kind = 'value' AND regexp_matches(value, '^\s*([0-9]+|''[^'']*'')[ \t]*=[ \t]*''((?:[^'']|'''')*)''\s*(?:;\s*)?$'))
       OR (kind = 'comment' AND regexp_matches(value, '^\s*([0-9]+|''[^'']*'')[ \t]*=[ \t]*(.*?)\s*(?:;\s*)?$'))
),
base_entries AS (
    SELECT * FROM label_entries WHERE file_name = (SELECT min(file_name) FROM label_files)
),
country_codes AS (
    SELECT CAST(code AS INTEGER) AS code, arg_max(label, line_no) AS country
    FROM base_entries WHERE kind = 'value' AND lower(section) = 'i94cntyl' GROUP BY 1
),
port_codes AS (
    SELECT code, arg_max(label, line_no) AS port
    FROM base_entries WHERE kind = 'value' AND lower(section) = '$i94prtl' GROUP BY 1
),
mode_codes AS (
    SELECT CAST(code AS INTEGER) AS code, arg_max(label, line_no) AS mode
    FROM base_entries WHERE kind = 'value' AND lower(section) = 'i94model' GROUP BY 1
),
state_codes AS (
    SELECT code, arg_max(label, line_no) AS state
    FROM base_entries WHERE kind = 'value' AND lower(section) = 'i94addrl' GROUP BY 1
),
visa_codes AS (
    SELECT CAST(code AS INTEGER) AS code, arg_max(label, line_no) AS type
    FROM base_entries WHERE kind = 'comment' AND upper(section) LIKE '%VISA%' GROUP BY 1
),
current_records AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY received_at DESC, extract_file DESC) AS rn
        FROM arrival_records
    ) WHERE rn = 1
),
arrivals AS (
    SELECT
        CAST(round_even(cicid, 0) AS BIGINT) AS cicid,
        CAST(round_even(i94yr, 0) AS INTEGER) AS i94yr,
        CAST(round_even(i94mon, 0) AS INTEGER) AS i94mon,
        CAST(round_even(i94cit, 0) AS INTEGER) AS i94cit,
        CAST(round_even(i94res, 0) AS INTEGER) AS i94res,
        i94port,
        CAST(round_even(arrdate, 0) AS BIGINT) AS arrdate,
        CAST(round_even(i94mode, 0) AS INTEGER) AS i94mode,
        i94addr,
        CAST(round_even(depdate, 0) AS BIGINT) AS depdate,
        CAST(round_even(i94bir, 0) AS INTEGER) AS i94bir,
        CAST(round_even(i94visa, 0) AS INTEGER) AS i94visa,
        CAST(round_even(count, 0) AS INTEGER) AS count,
        CAST(dtadfile AS BIGINT) AS dtadfile,
        visapost, occup, entdepa, entdepd, entdepu, matflag,
        CAST(round_even(biryear, 0) AS INTEGER) AS biryear,
        dtaddto, gender, insnum, airline,
        CAST(CAST(round_even(admnum, 0) AS BIGINT) AS VARCHAR) AS admnum,
        fltno, visatype
    FROM current_records
    WHERE i94addr IN (SELECT code FROM state_codes)
      AND CAST(round_even(i94cit, 0) AS INTEGER) IN (SELECT code FROM country_codes)
),
dated AS (
    SELECT *,
        DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrival_date,
        DATE '1960-01-01' + CAST(depdate AS INTEGER) AS departure_date,
        CASE WHEN regexp_matches(CAST(dtadfile AS VARCHAR), '^[0-9]{8}$')
            THEN CAST(try_strptime(CAST(dtadfile AS VARCHAR), '%Y%m%d') AS DATE) END AS filed_date,
        CASE WHEN regexp_matches(dtaddto, '^[0-9]{8}$')
            THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
    FROM arrivals
),
statused AS (
    SELECT *,
        CASE
            WHEN departure_date IS NULL THEN 'no_departure'
            WHEN departure_date < arrival_date THEN 'departed_before_arrival'
            WHEN admitted_until IS NULL THEN 'no_limit'
            WHEN departure_date > admitted_until THEN 'overstayed'
            ELSE 'within_limit'
        END AS status
    FROM dated
)
