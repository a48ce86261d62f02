-- Newest version of each user from inserts and updates: highest seq, last image in the record.
WITH rec AS (
  SELECT seq, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM db_changes
  WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')
), v AS (
  SELECT seq, row_index, r['id'] AS id, r['login_name'] AS login_name, r['user_level'] AS user_level,
         r['birthday'] AS birthday, r['gender'] AS gender FROM rec
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn FROM v WHERE id IS NOT NULL
)
SELECT id, login_name, user_level, birthday, gender, seq FROM ranked WHERE rn = 1
