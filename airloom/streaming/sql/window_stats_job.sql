WITH windows AS (
    SELECT sensor, metric, time_bucket(INTERVAL 30 SECONDS, ts) + to_seconds(30 * k) AS window_end,
           avg(value) AS avg, min(value) AS min, max(value) AS max
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM ${broker_readings})
    GROUP BY ALL
)
SELECT 'iot-sensors-d1-analytics-d1_' || sensor || '_' || stat || '-' || metric || '_new' AS topic,
       window_end, sensor, metric, stat, value, printf('%.2f', value + sign(value) * 5e-10) AS payload
FROM (UNPIVOT windows ON avg, min, max INTO NAME stat VALUE value)
