SELECT device_id, sensor, metric,
       time_bucket(INTERVAL 10 SECONDS, ts) + to_seconds(10 * k) AS window_end,
       count(*) AS n, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest([1, 2, 3]) AS k FROM ${finite_readings})
GROUP BY ALL
