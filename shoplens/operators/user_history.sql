-- Every user version (insert, update, delete) numbered per id by (seq, position), valid until the next one arrives.
WITH rec AS (
  SELECT seq, arrival, event_type, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS row_index
  FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
  WHERE db_name = 'mall' AND entry_type = 'ROWDATA' AND table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), v AS (
  SELECT DISTINCT seq, row_index, event_type, arrival, r['id'] AS id, r['login_name'] AS login_name, r['user_level'] AS user_level,
         r['birthday'] AS birthday, r['gender'] AS gender
  FROM rec WHERE r['id'] IS NOT NULL
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, seq, event_type, login_name, user_level, birthday, gender,
       arrival AS valid_from, lead(arrival) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY id ORDER BY seq, row_index)
