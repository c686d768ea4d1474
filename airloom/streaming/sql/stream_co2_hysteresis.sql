WITH flags AS (
    SELECT *, coalesce(
        last_value(CASE WHEN value > 700 THEN 'yes' WHEN value <= 650 THEN 'no' END IGNORE NULLS)
            OVER (PARTITION BY device_id ORDER BY ts, offset_no, partition_no),
        'no') AS flag
    FROM ${broker_readings}
    WHERE topic = 'iot-sensors-' || device_id || '-SCD41-co2'
), changes AS (
    SELECT * FROM flags
    QUALIFY flag IS DISTINCT FROM
        lag(flag) OVER (PARTITION BY device_id ORDER BY ts, offset_no, partition_no)
)
SELECT 'iot-' || unnest(['sensors', 'actuators']) || '-' || device_id || '-co2_threshold-crossed' AS topic,
       partition_no, offset_no, device_id, ts, value, flag
FROM changes
