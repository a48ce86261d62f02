-- Per UTC day of the alert time: sliding-window alerts, alerted devices and distinct implicated accounts.
WITH firsts AS (
  SELECT value, min(seq) AS seq, arg_min(arrival, seq) AS arrival FROM event_log GROUP BY value
), raw AS (
  SELECT seq, arrival, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM firsts
), e AS (
  SELECT seq, json_extract_string(v, '$.mid') AS mid, json_extract_string(v, '$.uid') AS uid,
         json_extract_string(v, '$.evid') AS evid, json_extract_string(v, '$.itemid') AS itemid,
         CAST(json_extract(v, '$.ts') AS BIGINT) AS ts, arrival
  FROM raw
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.mid') = 'VARCHAR' AND json_extract_string(v, '$.mid') <> ''
    AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
), timed AS (
  SELECT *, ts AS t FROM e
), w AS (
  SELECT timed.*, ws FROM timed, unnest(range(t // 10000 * 10000 - 300000 + 10000, t // 10000 * 10000 + 1, 10000)) AS r(ws)
), agg AS (
  SELECT mid, ws,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []::VARCHAR[]) AS item_ids,
         list(evid ORDER BY ts, seq) FILTER (WHERE evid IS NOT NULL) AS events,
         count(*) FILTER (WHERE evid = 'clickItem') AS clicks
  FROM w GROUP BY mid, ws
), alerts AS (
  SELECT mid || '_' || CAST((ws + 300000) // 60000 AS VARCHAR) AS alert_id, mid, uids, item_ids, events, ws + 300000 AS ts
  FROM agg WHERE len(uids) >= 3 AND clicks = 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC) AS rn FROM alerts
), final AS (
  SELECT alert_id, mid, uids, item_ids, events, ts FROM ranked WHERE rn = 1
)
SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(f2.uids) AS u FROM final f2
         WHERE DATE '1970-01-01' + CAST(f2.ts // 86400000 AS INTEGER) = DATE '1970-01-01' + CAST(final.ts // 86400000 AS INTEGER))) AS accounts
FROM final GROUP BY ALL
