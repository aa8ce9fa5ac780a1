SELECT code, port,
    CASE WHEN strpos(port, ', ') > 0 THEN trim(regexp_extract(port, '^(.*), (.*)$', 1)) ELSE trim(port) END AS place,
    CASE WHEN strpos(port, ', ') > 0 THEN trim(regexp_extract(port, '^(.*), (.*)$', 2)) END AS region
FROM port_codes
