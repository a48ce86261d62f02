-- First launches per UTC hour for every day from the earliest to the latest, against the day before.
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
), counts AS (
  SELECT log_date, log_hour AS hour, count(*) AS n FROM firsts WHERE rn = 1 GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date FROM counts
), grid AS (
  SELECT log_date, lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM days, range(24) t(h)
)
SELECT g.log_date, g.hour, coalesce(t.n, 0) AS today, coalesce(y.n, 0) AS yesterday
FROM grid g LEFT JOIN counts t ON t.log_date = g.log_date AND t.hour = g.hour
LEFT JOIN counts y ON y.log_date = g.log_date - 1 AND y.hour = g.hour
