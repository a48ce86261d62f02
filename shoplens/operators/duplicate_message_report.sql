-- Rows, replayed copies and resent messages per source and UTC arrival day.
WITH logs AS (
  SELECT 'startup_log' AS source, seq, arrival, value FROM startup_log
  UNION ALL
  SELECT 'event_log' AS source, seq, arrival, value FROM event_log
), per_seq AS (
  SELECT source, seq, count(*) AS copies, any_value(arrival) AS arrival, any_value(value) AS value FROM logs GROUP BY ALL
), marked AS (
  SELECT *, seq > min(seq) OVER (PARTITION BY source, value) AS resend FROM per_seq
), changes AS (
  SELECT 'db_changes' AS source, seq, count(*) AS copies, any_value(arrival) AS arrival, false AS resend
  FROM db_changes GROUP BY seq
), all_rows AS (
  SELECT source, copies, arrival, resend FROM marked UNION ALL SELECT source, copies, arrival, resend FROM changes
)
SELECT source, DATE '1970-01-01' + CAST(epoch_us(arrival) // 86400000000 AS INTEGER) AS arrival_date,
       sum(copies) AS rows, sum(copies - 1) AS replayed, count(*) FILTER (WHERE resend) AS resent
FROM all_rows GROUP BY ALL
