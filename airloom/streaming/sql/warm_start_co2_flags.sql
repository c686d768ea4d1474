WITH history AS (
    SELECT device_id, max(ts) AS handover, last(if(value > 700, 'yes', 'no') ORDER BY ts, seq) AS start
    FROM ${co2_readings}
    GROUP BY device_id
)
SELECT device_id, partition_no, offset_no, ts, value, if(value > 700, 'yes', 'no') AS flag,
       coalesce(lag(flag) OVER (PARTITION BY device_id ORDER BY ts, offset_no, partition_no), start)
           AS previous_flag
FROM ${broker_readings} AS live LEFT JOIN history USING (device_id)
WHERE topic = 'iot-sensors-' || device_id || '-SCD41-co2' AND (handover IS NULL OR ts > handover)
QUALIFY flag IS DISTINCT FROM previous_flag
