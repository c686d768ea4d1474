SELECT *, if(value > 700, 'yes', 'no') AS flag
FROM ${co2_readings}
QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY device_id ORDER BY ts, seq)
