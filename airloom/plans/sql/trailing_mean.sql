SELECT *, count(*) OVER span AS n, avg(value) OVER span AS mean_value
FROM ${finite_readings}
WINDOW span AS (PARTITION BY device_id, sensor, metric ORDER BY ts RANGE INTERVAL 300 SECONDS PRECEDING)
