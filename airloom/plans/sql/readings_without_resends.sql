SELECT * FROM ${finite_readings}
QUALIFY seq = max(seq) OVER (PARTITION BY device_id, sensor, metric, ts)
