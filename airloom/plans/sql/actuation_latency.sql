WITH messages AS (
    SELECT *, try(decode(payload)) AS text FROM ${device_messages} WHERE origin = 'local'
), readings AS (
    SELECT *, try_cast(regexp_replace(text, '\s', '', 'g') AS DOUBLE) AS value
    FROM messages
    WHERE branch = 'sensors' AND levels[4:] = ['SCD41', 'co2']
      AND regexp_full_match(text, ${number_pattern})
), changes AS (
    SELECT seq, device_id, ts, if(value > 700, 'yes', 'no') AS flag
    FROM readings
    WHERE isfinite(value)
    QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY device_id ORDER BY ts, seq)
)
SELECT c.*, min(m.ts) AS command_ts, min(epoch_us(m.ts) - epoch_us(c.ts)) / 1e6 AS latency_s
FROM changes AS c
LEFT JOIN messages AS m
    ON m.branch = 'actuators' AND m.device_id = c.device_id AND m.text = c.flag
    AND m.ts BETWEEN c.ts AND c.ts + INTERVAL 60 SECONDS
GROUP BY ALL
