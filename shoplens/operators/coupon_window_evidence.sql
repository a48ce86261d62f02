-- Per device and 5-second window of ts holding a coupon: accounts, coupon events, clicks and the verdict.
WITH firsts AS (
  SELECT value, min(seq) AS seq FROM event_log GROUP BY value
), raw AS (
  SELECT seq, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM firsts
), e AS (
  SELECT json_extract_string(v, '$.mid') AS mid, json_extract_string(v, '$.uid') AS uid,
         json_extract_string(v, '$.evid') AS evid, CAST(json_extract(v, '$.ts') AS BIGINT) // 5000 * 5000 AS ws
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), agg AS (
  SELECT mid, ws, count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
         count(*) FILTER (WHERE evid = 'coupon') AS coupon_events, count(*) FILTER (WHERE evid = 'clickItem') AS clicks
  FROM e GROUP BY mid, ws
)
SELECT mid, make_timestamp(ws * 1000) AS window_start, coupon_accounts, coupon_events, clicks,
       coupon_accounts >= 3 AND clicks = 0 AS alert
FROM agg WHERE coupon_events > 0
