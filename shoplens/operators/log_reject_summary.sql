-- Unusable log messages per source, UTC arrival date and first failing reason; each seq once.
WITH msgs AS (
  SELECT DISTINCT 'startup_log' AS source, seq, arrival, value FROM startup_log
  UNION ALL
  SELECT DISTINCT 'event_log' AS source, seq, arrival, value FROM event_log
), t0 AS (
  SELECT source, arrival, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v0 FROM msgs
), t AS (
  SELECT source, arrival, v0, CASE WHEN json_valid(v0) THEN v0 END AS v FROM t0
), r AS (
  SELECT source, DATE '1970-01-01' + CAST(epoch_us(arrival) // 86400000000 AS INTEGER) AS arrival_date,
         CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'not_json'
              WHEN json_type(v, '$.mid') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(v, '$.mid') = '' THEN 'no_mid'
              WHEN json_type(v, '$.ts') IS NULL OR json_type(v, '$.ts') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_ts'
         END AS reason
  FROM t
)
SELECT source, arrival_date, reason, count(*) AS rejects FROM r WHERE reason IS NOT NULL GROUP BY ALL
