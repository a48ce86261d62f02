-- Order inserts of the shop database, one row per id (highest seq, then last image), phone masked.
WITH rec AS (
  SELECT seq, arrival, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM db_changes
  WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT'
), img AS (
  SELECT seq, row_index, r['id'] AS id, r['province_id'] AS province_id, r['consignee'] AS consignee,
         r['order_comment'] AS order_comment, r['consignee_tel'] AS consignee_tel, r['order_status'] AS order_status,
         r['payment_way'] AS payment_way, r['user_id'] AS user_id, r['img_url'] AS img_url,
         r['total_amount'] AS total_amount, r['expire_time'] AS expire_time, r['delivery_address'] AS delivery_address,
         r['create_time'] AS create_time, r['operate_time'] AS operate_time, r['tracking_no'] AS tracking_no,
         r['parent_order_id'] AS parent_order_id, r['out_trade_no'] AS out_trade_no, r['trade_body'] AS trade_body
  FROM rec
), valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn FROM img
  WHERE id IS NOT NULL AND id <> ''
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT id, province_id, consignee, order_comment,
       CASE WHEN consignee_tel IS NULL THEN NULL
            ELSE substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) END AS consignee_tel,
       order_status, payment_way, user_id, img_url,
       CASE WHEN trim(total_amount, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN NULL
            ELSE TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(18, 2)) END AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body,
       CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour
FROM valid WHERE rn = 1
