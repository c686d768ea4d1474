WITH firsts AS (
    SELECT ts, date_trunc('minute', received_at) AS minute_start,
           (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay, delay BETWEEN 0 AND 86400 AS sound
    FROM ${first_deliveries}
), received AS (
    SELECT minute_start, count(*) AS n, count(*) FILTER (NOT sound) AS misdated,
           max(delay) FILTER (sound) AS max_delay_s
    FROM firsts GROUP BY ALL
), delivered AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(received_at))) AS minute_start, count(*) AS total
    FROM kafka_deliveries GROUP BY ALL
), waiting AS (
    SELECT minute_start, count(*) AS behind, min(ts) AS oldest_waiting_ts
    FROM (SELECT ts, unnest(range(date_trunc('minute', ts), firsts.minute_start, INTERVAL 1 MINUTE)) AS minute_start
          FROM firsts WHERE sound)
    GROUP BY ALL
)
SELECT minute_start, coalesce(n, 0) AS n_received, coalesce(misdated, 0) AS n_misdated,
       coalesce(total, 0) - n_received AS n_redelivered, max_delay_s,
       coalesce(behind, 0) AS n_waiting, oldest_waiting_ts
FROM delivered LEFT JOIN received USING (minute_start) FULL JOIN waiting USING (minute_start)
