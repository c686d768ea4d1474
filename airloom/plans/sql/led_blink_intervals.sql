WITH numbered AS (
    SELECT *, lead(ts) OVER board AS next_ts, count(*) FILTER (command = 'off') OVER board AS run
    FROM ${actuator_command_job}
    WINDOW board AS (PARTITION BY device_id ORDER BY ts, seq)
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, device_id, min(ts) AS start_ts,
       last(next_ts ORDER BY ts, seq) AS end_ts,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s, count(*) AS n_commands
FROM numbered
WHERE command = 'blink'
GROUP BY device_id, run
