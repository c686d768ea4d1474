WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, sensor, metric ORDER BY ts)
              - row_number() OVER (PARTITION BY device_id, sensor, metric, value ORDER BY ts) AS run
    FROM ${readings_without_resends}
)
SELECT device_id, sensor, metric, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n, value
FROM numbered
WHERE value <> 0
GROUP BY device_id, sensor, metric, value, run
HAVING n >= 12
