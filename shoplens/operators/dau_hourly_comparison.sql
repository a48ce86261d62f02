-- First launches per UTC hour of 2025-03-10 against 2025-03-09, all 24 hours.
WITH launch_raw AS (
  SELECT seq, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
), launches AS (
  SELECT seq, json_extract_string(v, '$.mid') AS mid, CAST(json_extract(v, '$.ts') AS BIGINT) AS ts,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract(v, '$.ts') AS BIGINT) / 86400000) AS INTEGER) AS log_date,
         lpad(CAST((CAST(json_extract(v, '$.ts') AS BIGINT) // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour
  FROM launch_raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), firsts AS (
  SELECT log_date, log_hour, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM launches
), hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT hour,
       (SELECT count(*) FROM firsts WHERE rn = 1 AND log_date = DATE '2025-03-10' AND log_hour = hour) AS today,
       (SELECT count(*) FROM firsts WHERE rn = 1 AND log_date = DATE '2025-03-09' AND log_hour = hour) AS yesterday
FROM hours
