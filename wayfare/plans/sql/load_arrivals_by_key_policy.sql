, typed AS (
    SELECT
        CAST(round_even(cicid, 0) AS BIGINT) AS cicid,
        CAST(round_even(i94yr, 0) AS INTEGER) AS i94yr,
        CAST(round_even(i94mon, 0) AS INTEGER) AS i94mon,
        CAST(round_even(i94cit, 0) AS INTEGER) AS i94cit,
        CAST(round_even(i94res, 0) AS INTEGER) AS i94res,
        i94port,
        CAST(round_even(arrdate, 0) AS BIGINT) AS arrdate,
        CAST(round_even(i94mode, 0) AS INTEGER) AS i94mode,
        CASE WHEN i94addr IS NULL OR i94addr IN (SELECT code FROM state_codes) THEN i94addr ELSE '99' END AS i94addr,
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
)
SELECT * FROM typed WHERE i94cit IN (SELECT code FROM country_codes)
