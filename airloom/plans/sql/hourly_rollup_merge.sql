SELECT device_id, sensor, metric, date_trunc('hour', ts) AS hour_start,
       count(*) AS n, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       last(value ORDER BY ts, seq) AS closing_value
FROM ${finite_readings}
GROUP BY ALL
