WITH readings AS (SELECT * FROM ${broker_readings})
SELECT c.topic, c.partition_no, c.offset_no, c.device_id, c.ts, c.value AS co2,
       count(*) AS n_hits, max(h.ts) AS last_hit_ts
FROM readings AS c
JOIN readings AS h ON h.device_id = c.device_id AND h.ts BETWEEN c.ts - INTERVAL 60 SECONDS AND c.ts
WHERE c.metric = 'co2' AND c.value > 700 AND h.metric = 'proximity' AND h.value > 5
GROUP BY ALL
