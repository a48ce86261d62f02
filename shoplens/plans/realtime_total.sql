-- Headline figures of 2025-03-10: active devices, devices first seen that day, order amount.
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
), firsts AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT 'dau' AS id, 1 AS position, 'daily active devices' AS name,
       CAST((SELECT count(DISTINCT mid) FROM launches WHERE log_date = DATE '2025-03-10') AS DECIMAL(28, 2)) AS value
UNION ALL
SELECT 'new_mid', 2, 'new devices', CAST((SELECT count(*) FROM firsts WHERE d = DATE '2025-03-10') AS DECIMAL(28, 2))
UNION ALL
SELECT 'order_amount', 3, 'order amount', CAST((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '2025-03-10') AS DECIMAL(28, 2))
