WITH lags AS (
    SELECT device_id,
           epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS in_fleet,
           epoch_us(max(ts) OVER (PARTITION BY device_id ORDER BY seq)) - epoch_us(ts) AS in_device
    FROM sensor_readings
)
SELECT delay_s, count(in_fleet) AS n_late, count(DISTINCT device_id) AS n_devices,
       count(*) FILTER (in_device > delay_s * 1e6) AS n_late_in_device
FROM (SELECT unnest([0, 1, 5, 30, 300, 3600]) AS delay_s) LEFT JOIN lags ON in_fleet > delay_s * 1e6
GROUP BY delay_s
