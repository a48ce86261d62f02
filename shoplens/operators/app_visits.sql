-- Visits: runs of a device's distinct messages of both topics with pauses of at most 30 minutes.
WITH raw AS (
  SELECT DISTINCT 1 AS launch, value, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
  UNION ALL
  SELECT DISTINCT 0, value, trim(value, ' ' || chr(9) || chr(10) || chr(13)) FROM event_log
), m AS (
  SELECT launch, json_extract_string(v, '$.mid') AS mid, json_extract_string(v, '$.uid') AS uid,
         json_extract_string(v, '$.evid') AS evid, CAST(json_extract(v, '$.ts') AS BIGINT) AS ts
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS opens FROM m
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT mid, make_timestamp(min(ts) * 1000) AS visit_start, make_timestamp(max(ts) * 1000) AS visit_end,
       count(*) FILTER (WHERE launch = 1) AS launches, count(*) FILTER (WHERE launch = 0) AS events, count(DISTINCT uid) AS accounts,
       count(*) FILTER (WHERE launch = 0 AND evid = 'clickItem') AS clicks, count(*) FILTER (WHERE launch = 0 AND evid = 'addCart') AS carts
FROM numbered GROUP BY mid, visit
