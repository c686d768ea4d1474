SELECT topic, partition_no, offset_no, device_id, sensor, metric, ts, value
FROM ${distinct_records}
WHERE kind = 'series' AND value IS NOT NULL
