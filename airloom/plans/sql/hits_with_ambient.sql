WITH ambient AS (SELECT * FROM ${readings_without_resends})
SELECT h.seq, h.device_id, h.ts, h.value AS proximity,
       arg_max(a.value, a.ts) FILTER (a.sensor = 'BH1750' AND a.metric = 'illumination') AS lux,
       max(a.ts) FILTER (a.sensor = 'BH1750' AND a.metric = 'illumination') AS lux_ts,
       arg_max(a.value, a.ts) FILTER (a.sensor = 'SCD41' AND a.metric = 'co2') AS co2,
       max(a.ts) FILTER (a.sensor = 'SCD41' AND a.metric = 'co2') AS co2_ts
FROM ${finite_readings} AS h
LEFT JOIN ambient AS a ON a.device_id = h.device_id AND a.ts BETWEEN h.ts - INTERVAL 60 SECONDS AND h.ts
WHERE h.metric = 'proximity' AND h.value > 5
GROUP BY ALL
