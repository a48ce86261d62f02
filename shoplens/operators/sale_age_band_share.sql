-- Age-band shares of the 'red' hits of 2025-03-10, rounded half up to one decimal.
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
), sales AS (
SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
       u.gender AS user_gender,
       CASE WHEN u.id IS NULL THEN 0
            WHEN regexp_full_match(u.birthday, '\d{4}-\d{2}-\d{2}') AND try_strptime(u.birthday, '%Y-%m-%d') IS NOT NULL
            THEN CAST(trunc(date_diff('day', CAST(u.birthday AS DATE), DATE '2025-03-17') / 365) AS INTEGER)
       END AS user_age,
       u.user_level,
       CASE WHEN trim(l.order_price, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN NULL
            ELSE TRY_CAST(trim(l.order_price, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(18, 2)) END AS sku_price,
       l.sku_name, CAST(substr(o.create_time, 1, 10) AS DATE) AS dt
FROM lines l
JOIN orders o ON o.rn = 1 AND o.id = l.order_id
  AND abs(epoch_us(l.arrival) - epoch_us(o.arrival)) <= 600000000
LEFT JOIN users u ON u.rn = 1 AND u.id = o.user_id
WHERE l.rn = 1

), hits AS (
  SELECT * FROM sales
  WHERE dt = DATE '2025-03-10'
    AND list_has_all(regexp_extract_all(lower(sku_name), '(\p{Han}|[^\p{Han}\p{M}\p{P}\p{S}\p{Z}\p{C}]+)'), ['red'])
)
SELECT b AS band, p AS position, CASE WHEN t = 0 THEN 0.0 ELSE floor((c * 2000 + t) / (2 * t)) / 10.0 END AS share
FROM (SELECT 'under_20' AS b, 1 AS p, (SELECT count(*) FROM hits WHERE user_age < 20) AS c, (SELECT count(*) FROM hits) AS t
      UNION ALL SELECT '20_to_29', 2, (SELECT count(*) FROM hits WHERE user_age BETWEEN 20 AND 29), (SELECT count(*) FROM hits)
      UNION ALL SELECT '30_and_over', 3, (SELECT count(*) FROM hits WHERE user_age >= 30), (SELECT count(*) FROM hits))
