-- Per shop table and id, the image of the change that ran last; rows whose last change is a delete are gone.
WITH img AS (
  SELECT table_name, event_type, seq, executed_at, unnest(row_images) AS record, generate_subscripts(row_images, 1) AS place
  FROM db_changes
  WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND table_name IS NOT NULL AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), ranked AS (
  SELECT *, record['id'] AS id,
         row_number() OVER (PARTITION BY table_name, record['id'] ORDER BY executed_at DESC, seq DESC, place DESC) AS rn
  FROM img WHERE record['id'] <> ''
)
SELECT table_name, id, record, seq, executed_at FROM ranked WHERE rn = 1 AND event_type <> 'DELETE'
