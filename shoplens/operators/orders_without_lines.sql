-- Cleaned orders whose id is the order_id of no order-line insert anywhere in the feed.
WITH rec AS (
  SELECT seq, table_name, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM db_changes WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
    AND table_name IN ('order_info', 'order_detail')
), orders AS (
  SELECT r['id'] AS id, r['user_id'] AS user_id, r['create_time'] AS create_time, r['total_amount'] AS total_amount,
         row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, row_index DESC) AS rn
  FROM rec
  WHERE table_name = 'order_info' AND r['id'] IS NOT NULL AND r['id'] <> ''
    AND regexp_full_match(r['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(r['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT id, user_id, CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
       CASE WHEN trim(total_amount, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN NULL
            ELSE TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(18, 2)) END AS total_amount
FROM orders o
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM rec l WHERE l.table_name = 'order_detail' AND l.r['order_id'] = o.id)
