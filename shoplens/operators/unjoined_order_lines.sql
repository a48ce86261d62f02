-- Newest order lines without a sale-detail row: no cleaned order, or arrival more than 600 s from the order's.
WITH rec AS (
  SELECT seq, arrival, table_name, event_type, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM db_changes WHERE db_name = 'mall' AND entry_type = 'ROWDATA'
), orders AS (
  SELECT r['id'] AS id, r['order_status'] AS order_status, r['create_time'] AS create_time, r['user_id'] AS user_id,
         arrival, row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, row_index DESC) AS rn
  FROM rec
  WHERE table_name = 'order_info' AND event_type = 'INSERT' AND r['id'] IS NOT NULL AND r['id'] <> ''
    AND regexp_full_match(r['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(r['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
), lines AS (
  SELECT r['id'] AS id, r['order_id'] AS order_id, r['sku_id'] AS sku_id, r['sku_name'] AS sku_name,
         r['order_price'] AS order_price, arrival,
         row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, row_index DESC) AS rn
  FROM rec
  WHERE table_name = 'order_detail' AND event_type = 'INSERT' AND r['id'] IS NOT NULL AND r['id'] <> ''
    AND r['order_id'] IS NOT NULL AND r['order_id'] <> ''
), users AS (
  SELECT r['id'] AS id, r['user_level'] AS user_level, r['birthday'] AS birthday, r['gender'] AS gender,
         row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, row_index DESC) AS rn
  FROM rec WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') AND r['id'] IS NOT NULL
)
SELECT l.id AS order_detail_id, l.order_id,
       CASE WHEN o.id IS NULL THEN 'no_order' ELSE 'outside_window' END AS reason,
       CASE WHEN o.id IS NULL THEN NULL ELSE (epoch_us(l.arrival) - epoch_us(o.arrival)) / 1e6 END AS gap_seconds
FROM lines l LEFT JOIN orders o ON o.rn = 1 AND o.id = l.order_id
WHERE l.rn = 1 AND (o.id IS NULL OR abs(epoch_us(l.arrival) - epoch_us(o.arrival)) > 600000000)
