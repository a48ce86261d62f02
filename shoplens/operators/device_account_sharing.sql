-- Accounts, coupon accounts, events and clicks per device and UTC day; equal value text counted once.
WITH raw AS (
  SELECT value, min(seq) AS seq FROM event_log GROUP BY value
), ok AS (
  SELECT seq, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM raw
), ev AS (
  SELECT json_extract_string(v, '$.mid') AS mid, json_extract_string(v, '$.uid') AS uid,
         json_extract_string(v, '$.evid') AS evid,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract(v, '$.ts') AS BIGINT) / 86400000) AS INTEGER) AS log_date
  FROM ok
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
)
SELECT log_date, mid, count(DISTINCT uid) AS accounts,
       count(DISTINCT CASE WHEN evid = 'coupon' THEN uid END) AS coupon_accounts,
       count(*) AS events, count(*) FILTER (WHERE evid = 'clickItem') AS clicks
FROM ev GROUP BY log_date, mid
