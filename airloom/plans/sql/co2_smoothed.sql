WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS place FROM ${co2_readings}
), steps AS (
    SELECT *, value AS smoothed FROM numbered WHERE place = 1
    UNION ALL
    SELECT r.*, r.value + (s.smoothed - r.value) * exp((epoch_us(s.ts) - epoch_us(r.ts)) / 300e6)
    FROM steps AS s JOIN numbered AS r ON r.device_id = s.device_id AND r.place = s.place + 1
)
SELECT * EXCLUDE (place) FROM steps
