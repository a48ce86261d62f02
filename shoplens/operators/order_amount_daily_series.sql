-- Orders and amount per creation day from the earliest to the latest day, with the previous day's amount.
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
), per_day AS (
  SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS order_amount FROM orders GROUP BY create_date
), spine AS (SELECT CAST(unnest(generate_series(min(create_date), max(create_date), INTERVAL 1 DAY)) AS DATE) AS create_date FROM per_day)
SELECT s.create_date, coalesce(p.orders, 0) AS orders, p.order_amount, y.order_amount AS previous_amount
FROM spine s LEFT JOIN per_day p ON p.create_date = s.create_date LEFT JOIN per_day y ON y.create_date = s.create_date - 1
