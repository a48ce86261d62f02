-- Devices whose earliest active UTC day is each date.
WITH raw AS (
  SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
), launches AS (
  SELECT json_extract_string(v, '$.mid') AS mid,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract(v, '$.ts') AS BIGINT) / 86400000) AS INTEGER) AS log_date
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), firsts AS (SELECT mid, min(log_date) AS log_date FROM launches GROUP BY mid)
SELECT log_date, count(*) AS new_devices FROM firsts GROUP BY log_date
