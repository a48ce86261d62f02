-- Devices first seen on each UTC day and how many of them are active again each number of days later.
WITH raw AS (
  SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
), l AS (
  SELECT DISTINCT json_extract_string(v, '$.mid') AS mid,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract(v, '$.ts') AS BIGINT) / 86400000) AS INTEGER) AS day
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), firsts AS (SELECT mid, min(day) AS first_date FROM l GROUP BY mid),
sizes AS (SELECT first_date, count(*) AS devices FROM firsts GROUP BY first_date)
SELECT first_date, CAST(date_diff('day', first_date, day) AS INTEGER) AS days_after, devices, count(*) AS active, count(*) / devices AS retention
FROM l JOIN firsts USING (mid) JOIN sizes USING (first_date) GROUP BY first_date, day, devices
