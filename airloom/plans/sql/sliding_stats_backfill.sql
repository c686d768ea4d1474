SELECT upper(sensor) AS sensor, metric,
       time_bucket(INTERVAL 30 SECONDS, ts) + to_seconds(30 * k) AS window_end,
       count(*) AS n, sum(value) AS sum_value, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(range(1, 11)) AS k FROM ${finite_readings})
GROUP BY 1, 2, 3
