SELECT device_id, sensor, metric, ts, value
FROM ${broker_readings}
QUALIFY row_number() OVER (PARTITION BY device_id, sensor, metric
                           ORDER BY ts DESC, offset_no DESC, topic DESC, partition_no DESC) = 1
