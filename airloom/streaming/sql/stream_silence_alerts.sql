SELECT device_id, ts AS last_seen, lead(ts) OVER board AS back_at,
       (epoch_us(lead(ts) OVER board) - epoch_us(ts)) / 1e6 AS silent_s
FROM (SELECT DISTINCT device_id, ts FROM ${distinct_records} WHERE kind = 'series')
WINDOW board AS (PARTITION BY device_id ORDER BY ts)
QUALIFY coalesce(back_at, max(ts) OVER ()) > ts + INTERVAL 60 SECONDS
