-- Daily active devices per UTC day, region and operating system of the first launch.
WITH raw AS (
  SELECT seq, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
), l AS (
  SELECT seq, json_extract_string(v, '$.mid') AS mid, json_extract_string(v, '$.area') AS area,
         json_extract_string(v, '$.os') AS os, CAST(json_extract(v, '$.ts') AS BIGINT) AS ts
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), ranked AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS log_date,
         row_number() OVER (PARTITION BY DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER), mid ORDER BY ts, seq) AS rn
  FROM l
)
SELECT log_date, area, os, count(*) AS devices FROM ranked WHERE rn = 1 GROUP BY ALL
