-- Active devices per UTC day from the earliest to the latest day, with the previous day's figure and new devices.
WITH raw AS (
  SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
), l AS (
  SELECT json_extract_string(v, '$.mid') AS mid,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract(v, '$.ts') AS BIGINT) / 86400000) AS INTEGER) AS log_date
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), per_day AS (SELECT log_date, count(DISTINCT mid) AS dau FROM l GROUP BY log_date),
firsts AS (SELECT mid, min(log_date) AS d FROM l GROUP BY mid),
new AS (SELECT d AS log_date, count(*) AS n FROM firsts GROUP BY d),
spine AS (SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date FROM per_day)
SELECT s.log_date, coalesce(p.dau, 0) AS dau, coalesce(y.dau, 0) AS previous_dau, coalesce(n.n, 0) AS new_devices
FROM spine s LEFT JOIN per_day p ON p.log_date = s.log_date
LEFT JOIN per_day y ON y.log_date = s.log_date - 1 LEFT JOIN new n ON n.log_date = s.log_date
