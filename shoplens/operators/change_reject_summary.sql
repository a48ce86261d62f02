-- Routed change rows with unusable key, time, amount, price or birthday, per topic and reason (each counted).
WITH rec AS (
  SELECT seq, table_name, event_type, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM (SELECT DISTINCT ON (seq) * FROM db_changes) WHERE db_name = 'mall' AND entry_type = 'ROWDATA'
), routed AS (
  SELECT CASE WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'order'
              WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
              WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user' END AS topic, r
  FROM rec
), flags AS (
  SELECT topic, 'no_id' AS reason FROM routed WHERE topic IS NOT NULL AND (r['id'] IS NULL OR r['id'] = '')
  UNION ALL
  SELECT topic, 'bad_create_time' FROM routed WHERE topic = 'order'
    AND NOT coalesce(regexp_full_match(r['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     AND try_strptime(r['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
  UNION ALL
  SELECT topic, 'bad_amount' FROM routed WHERE topic = 'order' AND r['total_amount'] IS NOT NULL
    AND TRY_CAST(trim(r['total_amount'], ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38, 10)) IS NULL
  UNION ALL
  SELECT topic, 'no_order_id' FROM routed WHERE topic = 'order_detail' AND (r['order_id'] IS NULL OR r['order_id'] = '')
  UNION ALL
  SELECT topic, 'bad_price' FROM routed WHERE topic = 'order_detail' AND r['order_price'] IS NOT NULL
    AND TRY_CAST(trim(r['order_price'], ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38, 10)) IS NULL
  UNION ALL
  SELECT topic, 'bad_birthday' FROM routed WHERE topic = 'user' AND r['birthday'] IS NOT NULL
    AND NOT coalesce(regexp_full_match(r['birthday'], '\d{4}-\d{2}-\d{2}') AND try_strptime(r['birthday'], '%Y-%m-%d') IS NOT NULL, false)
)
SELECT topic, reason, count(*) AS row_count FROM flags GROUP BY ALL
