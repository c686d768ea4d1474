WITH clocked AS (
    SELECT *, max(least(ts, received_at)) OVER (
        ORDER BY received_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM ${delivered_readings}
), placed AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, ts) + to_seconds(30 * k) AS window_end,
           coalesce(window_end + INTERVAL 30 SECONDS <= clock, false) AS missed
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM clocked)
), windows AS (
    SELECT sensor, metric, window_end, avg(value) FILTER (NOT missed) AS avg,
           min(value) FILTER (NOT missed) AS min, max(value) FILTER (NOT missed) AS max,
           count(*) FILTER (NOT missed) AS n, count(*) FILTER (missed) AS n_late
    FROM placed
    GROUP BY ALL
    HAVING n > 0
)
SELECT 'iot-sensors-d1-analytics-d1_' || sensor || '_' || stat || '-' || metric || '_new' AS topic,
       window_end, sensor, metric, stat, value, n, n_late,
       printf('%.2f', value + sign(value) * 5e-10) AS payload
FROM (UNPIVOT windows ON avg, min, max INTO NAME stat VALUE value)
