-- Answers to every served realtime request: three headline rows or 24 hourly rows with the day before.
WITH rec AS (
  SELECT seq, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM db_changes
  WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT'
), ranked AS (
  SELECT r['id'] AS id, r['create_time'] AS create_time, r['total_amount'] AS total_amount,
         row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, row_index DESC) AS rn
  FROM rec
  WHERE r['id'] IS NOT NULL AND r['id'] <> ''
    AND regexp_full_match(r['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(r['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
), orders AS (
  SELECT id, CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour,
         CASE WHEN trim(total_amount, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN NULL
              ELSE TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(18, 2)) END AS total_amount
  FROM ranked WHERE rn = 1
), launch_raw AS (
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
  SELECT mid, min(log_date) AS d FROM launches GROUP BY mid
), dau_rows AS (
  SELECT log_date, log_hour, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM launches
), req AS (
  SELECT request_id, endpoint, metric, CAST(try_strptime(req_date, '%Y-%m-%d') AS DATE) AS day FROM dashboard_requests
  WHERE endpoint IN ('realtime-total', 'realtime-hour') AND regexp_full_match(req_date, '\d{4}-\d{2}-\d{2}')
    AND try_strptime(req_date, '%Y-%m-%d') IS NOT NULL
    AND (endpoint = 'realtime-total' OR metric IN ('dau', 'order_amount'))
), hourly AS (
  SELECT 'dau' AS metric, log_date AS d, log_hour AS hour, CAST(count(*) AS DECIMAL(28, 2)) AS n FROM dau_rows WHERE rn = 1 GROUP BY ALL
  UNION ALL
  SELECT 'order_amount', create_date, create_hour, CAST(sum(total_amount) AS DECIMAL(28, 2)) FROM orders
  WHERE total_amount IS NOT NULL GROUP BY ALL
), hour_req AS (
  SELECT request_id, metric, day, lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM req, range(24) t(h) WHERE endpoint = 'realtime-hour'
)
SELECT request_id, 'dau' AS label,
       CAST((SELECT count(DISTINCT mid) FROM launches WHERE log_date = req.day) AS DECIMAL(28, 2)) AS today,
       CAST(NULL AS DECIMAL(28, 2)) AS yesterday
FROM req WHERE endpoint = 'realtime-total'
UNION ALL
SELECT request_id, 'new_mid', CAST((SELECT count(*) FROM firsts WHERE d = req.day) AS DECIMAL(28, 2)), NULL FROM req WHERE endpoint = 'realtime-total'
UNION ALL
SELECT request_id, 'order_amount', CAST((SELECT sum(total_amount) FROM orders WHERE create_date = req.day) AS DECIMAL(28, 2)), NULL
FROM req WHERE endpoint = 'realtime-total'
UNION ALL
SELECT r.request_id, r.hour, coalesce(t.n, 0), coalesce(y.n, 0)
FROM hour_req r LEFT JOIN hourly t ON t.metric = r.metric AND t.d = r.day AND t.hour = r.hour
LEFT JOIN hourly y ON y.metric = r.metric AND y.d = r.day - 1 AND y.hour = r.hour
