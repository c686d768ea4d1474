SELECT seq, device_id, ts, value FROM ${finite_readings} WHERE sensor = 'SCD41' AND metric = 'co2'
