WITH spans AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY device_id ORDER BY ts, seq),
                    ts + INTERVAL 60 SECONDS) AS until
    FROM ${co2_readings}
), parts AS (
    SELECT *, epoch_us(least(until, (reading_date + 1)::TIMESTAMP))
              - epoch_us(greatest(ts, reading_date::TIMESTAMP)) AS held
    FROM (SELECT *, ts::DATE + unnest([0, 1]) AS reading_date FROM spans)
)
SELECT device_id, reading_date, sum(held) / 1e6 AS covered_s,
       sum(if(value > 700, held, 0)) / 1e6 AS above_s, sum(value * held) / sum(held) AS weighted_mean,
       rank() OVER (PARTITION BY reading_date ORDER BY above_s DESC)::INT AS day_rank
FROM parts
WHERE held > 0
GROUP BY device_id, reading_date
