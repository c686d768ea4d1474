WITH RECURSIVE readings AS MATERIALIZED (SELECT * FROM ${delivered_readings}), light AS MATERIALIZED (
    SELECT *, avg(value) OVER (PARTITION BY device_id ORDER BY received_at
                               RANGE INTERVAL 300 SECONDS PRECEDING EXCLUDE TIES) AS mean_value
    FROM readings
    WHERE topic = 'iot-sensors-' || device_id || '-BH1750-illumination'
    QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY device_id, received_at)
), starts AS (
    SELECT device_id, min(received_at) AS received_at, false AS emits FROM light GROUP BY device_id
    UNION ALL
    SELECT s.device_id, min(l.received_at), true
    FROM starts AS s
    JOIN light AS l ON l.device_id = s.device_id AND l.received_at > s.received_at + INTERVAL 30 SECONDS
    GROUP BY s.device_id
), changes AS (
    SELECT *, if(value > 700, 'yes', 'no') AS flag
    FROM readings
    WHERE topic = 'iot-sensors-' || device_id || '-SCD41-co2'
    QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY device_id ORDER BY received_at, delivery_id)
)
SELECT 'iot-sensors-' || device_id || '-BH1750_avg-illumination' AS topic, delivery_id, received_at,
       mean_value AS value, NULL AS flag, printf('%.2f', mean_value + sign(mean_value) * 5e-10) AS payload
FROM starts JOIN light USING (device_id, received_at)
WHERE emits
UNION ALL
SELECT 'iot-' || unnest(['sensors', 'actuators']) || '-' || device_id || '-co2_threshold-crossed',
       delivery_id, received_at, value, flag, flag
FROM changes
