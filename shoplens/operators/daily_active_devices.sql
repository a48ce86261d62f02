-- First launch per UTC day and device: the usable launch with the smallest (ts, seq).
WITH raw AS (
  SELECT seq, arrival, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
), ok AS (
  SELECT seq, v FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), launches AS (
  SELECT seq, json_extract_string(v, '$.mid') AS mid, json_extract_string(v, '$.uid') AS uid,
         json_extract_string(v, '$.appid') AS appid, json_extract_string(v, '$.area') AS area,
         json_extract_string(v, '$.os') AS os, json_extract_string(v, '$.ch') AS ch,
         json_extract_string(v, '$.type') AS log_type, json_extract_string(v, '$.vs') AS vs,
         CAST(json_extract(v, '$.ts') AS BIGINT) AS ts
  FROM ok
), dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS log_date,
         lpad(CAST((ts // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour
  FROM launches
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM dated
)
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, ts, log_hour FROM ranked WHERE rn = 1
