-- Per viewed item: accounts that viewed it, carted it from then on, ordered it from then on, and ordered it after such a cart.
WITH raw AS (
  SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM event_log
), e AS MATERIALIZED (
  SELECT json_extract_string(v, '$.uid') AS uid, json_extract_string(v, '$.itemid') AS itemid,
         json_extract_string(v, '$.evid') AS evid, CAST(json_extract(v, '$.ts') AS BIGINT) AS ts
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), rec AS (
  SELECT seq, table_name, unnest(row_images) AS r, generate_subscripts(row_images, 1) AS place
  FROM db_changes WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
), orders AS (
  SELECT r['id'] AS id, arg_max(r['user_id'], (seq, place)) AS uid, arg_max(r['create_time'], (seq, place)) AS created
  FROM rec
  WHERE table_name = 'order_info' AND r['id'] <> '' AND regexp_full_match(r['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(r['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY r['id']
), lines AS (
  SELECT arg_max(r['order_id'], (seq, place)) AS order_id, arg_max(r['sku_id'], (seq, place)) AS itemid
  FROM rec WHERE table_name = 'order_detail' AND r['id'] <> '' AND r['order_id'] <> '' GROUP BY r['id']
), bought AS (
  SELECT uid, itemid, epoch_ms(strptime(created, '%Y-%m-%d %H:%M:%S')) AS ts FROM lines JOIN orders ON orders.id = lines.order_id
), viewed AS (
  SELECT uid, itemid, min(ts) AS ts FROM e WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY uid, itemid
), carted AS (
  SELECT DISTINCT e.uid, e.itemid, e.ts FROM e JOIN viewed v ON v.uid = e.uid AND v.itemid = e.itemid AND e.ts >= v.ts WHERE evid = 'addCart'
)
SELECT v.itemid, count(*) AS viewers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM carted c WHERE c.uid = v.uid AND c.itemid = v.itemid)) AS carted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bought b WHERE b.uid = v.uid AND b.itemid = v.itemid AND b.ts >= v.ts)) AS ordered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM carted c JOIN bought b ON b.uid = c.uid AND b.itemid = c.itemid AND b.ts >= c.ts
                                      WHERE c.uid = v.uid AND c.itemid = v.itemid)) AS ordered_from_cart
FROM viewed v GROUP BY v.itemid
