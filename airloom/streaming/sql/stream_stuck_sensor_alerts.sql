WITH numbered AS (
    SELECT *, lead(ts) OVER series AS next_ts, lead(value) OVER series AS next_value,
           row_number() OVER series
           - row_number() OVER (PARTITION BY device_id, sensor, metric, value ORDER BY ts) AS run
    FROM ${readings_without_resends}
    WINDOW series AS (PARTITION BY device_id, sensor, metric ORDER BY ts)
)
SELECT device_id, sensor, metric, min(ts) AS start_ts, list(ts ORDER BY ts)[12] AS alert_ts,
       count(*) AS n, value, last(next_ts ORDER BY ts) AS moved_at,
       last(next_value ORDER BY ts) AS new_value
FROM numbered
WHERE value <> 0
GROUP BY device_id, sensor, metric, value, run
HAVING n >= 12
