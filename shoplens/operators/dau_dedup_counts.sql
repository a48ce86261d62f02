-- Per 5-second arrival batch: launches, launches of (day, device) pairs unseen before, new pairs.
WITH raw AS (
  SELECT DISTINCT seq, arrival, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM startup_log
), l AS (
  SELECT seq, json_extract_string(v, '$.mid') AS mid,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract(v, '$.ts') AS BIGINT) / 86400000) AS INTEGER) AS log_date,
         (epoch_us(arrival) // 1000) // 5000 * 5000 AS b
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), f AS (
  SELECT *, min(b) OVER (PARTITION BY log_date, mid) AS first_b FROM l
)
SELECT make_timestamp(b * 1000) AS batch_start, count(*) AS launches,
       count(*) FILTER (WHERE b = first_b) AS unseen,
       count(DISTINCT CASE WHEN b = first_b THEN mid || '|' || CAST(log_date AS VARCHAR) END) AS new_pairs
FROM f GROUP BY b
