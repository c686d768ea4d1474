WITH windows AS (
    SELECT sensor, metric, time_bucket(INTERVAL 10 SECONDS, ts) + to_seconds(10 * k) AS window_end,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT *, unnest([1, 2, 3]) AS k FROM ${finite_readings})
    GROUP BY ALL
)
SELECT *, 'iot-sensors-d1-analytics-output' AS topic,
       sensor || '-' || metric || ',' || epoch_ms(window_end) || ',' || array_to_string(
           [printf('%.2f', x + sign(x) * 5e-10) FOR x IN [avg_value, min_value, max_value]], ','
       ) AS payload
FROM windows
