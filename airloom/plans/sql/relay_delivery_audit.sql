WITH messages AS (SELECT * FROM ${device_messages}), delays AS (
    SELECT due.seq, due.device_id, if(due.origin = 'local', 'up', 'down') AS direction,
           min(epoch_us(seen.ts) - epoch_us(due.ts)) / 1e6 AS delay_s
    FROM messages AS due
    LEFT JOIN messages AS seen
        ON seen.origin = if(due.origin = 'local', 'remote', 'local')
        AND seen.topic = due.topic AND seen.payload IS NOT DISTINCT FROM due.payload
        AND seen.ts BETWEEN due.ts AND due.ts + INTERVAL 5 SECONDS
    WHERE (due.origin = 'local' AND due.branch = 'sensors')
       OR (due.origin = 'remote' AND due.branch = 'actuators')
    GROUP BY ALL
)
SELECT device_id, direction, count(*) AS n_due, count(*) - count(delay_s) AS n_lost,
       avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s
FROM delays
GROUP BY ALL
