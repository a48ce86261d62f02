-- Orders, buyers and amount for all 16 subsets of day, province, gender and age band.
WITH rec AS (
  SELECT seq, table_name, event_type, unnest(row_images) AS r, generate_subscripts(row_images, 1) AS pos
  FROM db_changes WHERE db_name = 'mall' AND entry_type = 'ROWDATA'
), o AS (
  SELECT r['user_id'] AS user_id, r['province_id'] AS province_id, CAST(substr(r['create_time'], 1, 10) AS DATE) AS create_date,
         TRY_CAST(nullif(trim(r['total_amount'], ' ' || chr(9) || chr(10) || chr(13)), '') AS DECIMAL(18,2)) AS total_amount
  FROM rec WHERE table_name = 'order_info' AND event_type = 'INSERT' AND r['id'] <> ''
    AND regexp_full_match(r['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(r['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, pos DESC) = 1
), u AS (
  SELECT r['id'] AS id, r['gender'] AS gender, r['birthday'] AS birthday
  FROM rec WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') AND r['id'] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, pos DESC) = 1
), s AS (
  SELECT o.*, u.gender AS user_gender,
         CASE WHEN u.id IS NULL THEN 0
              WHEN regexp_full_match(u.birthday, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(u.birthday AS DATE) IS NOT NULL
              THEN CAST(trunc(date_diff('day', TRY_CAST(u.birthday AS DATE), DATE '2025-03-17') / 365) AS INTEGER) END AS age
  FROM o LEFT JOIN u ON u.id = o.user_id
), b AS (
  SELECT *, CASE WHEN age < 20 THEN 'under_20' WHEN age < 30 THEN '20_to_29' WHEN age IS NOT NULL THEN '30_and_over' END AS age_band FROM s
)
SELECT concat_ws(',', CASE WHEN grouping(create_date) = 0 THEN 'create_date' END, CASE WHEN grouping(province_id) = 0 THEN 'province_id' END,
                 CASE WHEN grouping(user_gender) = 0 THEN 'user_gender' END, CASE WHEN grouping(age_band) = 0 THEN 'age_band' END) AS dimensions,
       create_date, province_id, user_gender, age_band, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_amount
FROM b GROUP BY CUBE (create_date, province_id, user_gender, age_band)
