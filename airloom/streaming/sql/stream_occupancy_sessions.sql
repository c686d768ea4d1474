WITH hits AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 120 SECONDS AS starts
    FROM ${broker_readings}
    WHERE metric = 'proximity' AND value > 5
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY ts) AS visit FROM hits
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hits, max(value) AS peak_value
FROM numbered
GROUP BY device_id, visit
HAVING n_hits >= 2
