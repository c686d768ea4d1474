WITH RECURSIVE readings AS MATERIALIZED (SELECT * FROM ${broker_readings}), light AS MATERIALIZED (
    SELECT *, avg(value) OVER (PARTITION BY device_id ORDER BY ts
                               RANGE INTERVAL 300 SECONDS PRECEDING) AS mean_value
    FROM readings
    WHERE topic = 'iot-sensors-' || device_id || '-BH1750-illumination'
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY offset_no, partition_no) = 1
), starts AS (
    SELECT device_id, min(ts) AS ts, false AS emits FROM light GROUP BY device_id
    UNION ALL
    SELECT s.device_id, min(l.ts), true
    FROM starts AS s JOIN light AS l ON l.device_id = s.device_id AND l.ts > s.ts + INTERVAL 30 SECONDS
    GROUP BY s.device_id
), changes AS (
    SELECT *, if(value > 700, 'yes', 'no') AS flag
    FROM readings
    WHERE topic = 'iot-sensors-' || device_id || '-SCD41-co2'
    QUALIFY flag IS DISTINCT FROM
        lag(flag) OVER (PARTITION BY device_id ORDER BY ts, offset_no, partition_no)
)
SELECT 'iot-sensors-' || device_id || '-BH1750_avg-illumination' AS topic, partition_no, offset_no, ts,
       mean_value, NULL AS flag, printf('%.2f', mean_value + sign(mean_value) * 5e-10) AS payload
FROM starts JOIN light USING (device_id, ts)
WHERE emits
UNION ALL
SELECT 'iot-' || unnest(['sensors', 'actuators']) || '-' || device_id || '-co2_threshold-crossed',
       partition_no, offset_no, ts, NULL, flag, flag
FROM changes
