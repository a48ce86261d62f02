-- Per 5-second arrival batch: order-line pairs, orders without a line and lines without an order in the batch.
WITH rec AS (
  SELECT seq, arrival, table_name, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM (SELECT DISTINCT ON (seq) * FROM db_changes) WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
    AND table_name IN ('order_info', 'order_detail')
), o AS (
  SELECT seq, row_index, (epoch_us(arrival) // 1000) // 5000 * 5000 AS b, r['id'] AS k FROM rec
  WHERE table_name = 'order_info' AND r['id'] IS NOT NULL AND r['id'] <> ''
), l AS (
  SELECT seq, row_index, (epoch_us(arrival) // 1000) // 5000 * 5000 AS b, r['order_id'] AS k FROM rec
  WHERE table_name = 'order_detail' AND r['id'] IS NOT NULL AND r['id'] <> '' AND r['order_id'] IS NOT NULL AND r['order_id'] <> ''
), batches AS (SELECT b FROM o UNION SELECT b FROM l)
SELECT make_timestamp(b * 1000) AS batch_start,
       (SELECT count(*) FROM o JOIN l ON o.b = l.b AND o.k = l.k WHERE o.b = batches.b) AS matched_pairs,
       (SELECT count(*) FROM o WHERE o.b = batches.b AND NOT EXISTS (SELECT 1 FROM l WHERE l.b = o.b AND l.k = o.k)) AS order_only,
       (SELECT count(*) FROM l WHERE l.b = batches.b AND NOT EXISTS (SELECT 1 FROM o WHERE o.b = l.b AND o.k = l.k)) AS line_only
FROM batches
