WITH numbered AS (
    SELECT *, lead(ts) OVER board AS next_ts, count(*) FILTER (value <= 700) OVER board AS run
    FROM ${co2_readings}
    WINDOW board AS (PARTITION BY device_id ORDER BY ts, seq)
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, device_id, min(ts) AS start_ts,
       last(next_ts ORDER BY ts, seq) AS end_ts,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s,
       count(*) AS n, max(value) AS peak_value, first(ts ORDER BY value DESC, ts) AS peak_ts
FROM numbered
WHERE value > 700
GROUP BY device_id, run
