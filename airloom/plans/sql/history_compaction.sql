SELECT device_id, upper(sensor) AS sensor, metric, ts, max(seq) AS seq, arg_max(value, seq) AS value,
       count(*) AS n_sent, count(DISTINCT value) > 1 AS conflicting
FROM ${finite_readings}
GROUP BY 1, 2, 3, 4
