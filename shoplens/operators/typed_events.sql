-- Usable event messages, one row per seq, with UTC day and hour of ts.
WITH raw AS (
  SELECT DISTINCT seq, arrival, value, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM event_log
), ok AS (
  SELECT * FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
)
SELECT seq, arrival, json_extract_string(v, '$.mid') AS mid, json_extract_string(v, '$.uid') AS uid,
       json_extract_string(v, '$.appid') AS appid, json_extract_string(v, '$.area') AS area,
       json_extract_string(v, '$.os') AS os, json_extract_string(v, '$.ch') AS ch,
       json_extract_string(v, '$.type') AS event_type, json_extract_string(v, '$.evid') AS evid,
       json_extract_string(v, '$.pgid') AS pgid, json_extract_string(v, '$.npgid') AS npgid,
       json_extract_string(v, '$.itemid') AS itemid, CAST(json_extract(v, '$.ts') AS BIGINT) AS ts,
       DATE '1970-01-01' + CAST(floor(CAST(json_extract(v, '$.ts') AS BIGINT) / 86400000) AS INTEGER) AS log_date,
       lpad(CAST((CAST(json_extract(v, '$.ts') AS BIGINT) // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour
FROM ok
