SELECT seq AS first_seq, lead(seq) OVER board AS second_seq, device_id,
       ts AS first_ts, lead(ts) OVER board AS second_ts,
       value AS first_value, lead(value) OVER board AS second_value
FROM ${readings_without_resends}
WHERE metric = 'proximity'
WINDOW board AS (PARTITION BY device_id ORDER BY ts, seq)
QUALIFY first_value > 5 AND second_value > 5 AND second_ts < first_ts + INTERVAL 30 SECONDS
