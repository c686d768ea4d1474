SELECT seq AS first_seq, lead(seq) OVER board AS second_seq, device_id,
       ts AS first_ts, lead(ts) OVER board AS second_ts,
       value AS first_value, lead(value) OVER board AS second_value,
       'ALERT: student ' || device_id || ' detected occupancy at '
           || floor(epoch_us(ts) / 1000)::BIGINT AS alert
FROM ${finite_readings}
WINDOW board AS (PARTITION BY device_id ORDER BY ts, seq)
QUALIFY metric = 'proximity' AND lead(metric) OVER board = 'proximity'
    AND first_value > 5 AND second_value > 5 AND second_ts < first_ts + INTERVAL 10 SECONDS
