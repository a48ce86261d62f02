-- Lateness of usable log messages (arrival minus ts) per source and UTC day of ts; each seq once.
WITH msgs AS (
  SELECT DISTINCT 'startup_log' AS source, seq, arrival, value FROM startup_log
  UNION ALL
  SELECT DISTINCT 'event_log' AS source, seq, arrival, value FROM event_log
), t AS (
  SELECT source, arrival, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM msgs
), ok AS (
  SELECT source, arrival, CAST(json_extract(v, '$.ts') AS BIGINT) AS ts FROM t
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), l AS (
  SELECT source, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS log_date,
         (epoch_us(arrival) - ts * 1000) / 1e6 AS lateness,
         DATE '1970-01-01' + CAST(epoch_us(arrival) // 86400000000 AS INTEGER) AS arrival_date
  FROM ok
)
SELECT source, log_date, count(*) AS messages, count(*) FILTER (WHERE lateness > 10) AS over_10s,
       count(*) FILTER (WHERE lateness > 600) AS over_10min, count(*) FILTER (WHERE arrival_date > log_date) AS arrived_next_day,
       max(lateness) AS max_lateness_seconds
FROM l GROUP BY ALL
