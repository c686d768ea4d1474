WITH limits AS (
    SELECT unnest(range(500, 1501, 50))::INT AS limit_ppm
), flags AS (
    SELECT *, value > limit_ppm AS above,
           above IS DISTINCT FROM
               lag(above) OVER (PARTITION BY limit_ppm, device_id ORDER BY ts, seq) AS changes
    FROM (SELECT *, unnest(range(500, 1501, 50)) AS limit_ppm FROM ${co2_readings})
)
SELECT limits.limit_ppm, count(*) FILTER (above) AS n_above,
       count(DISTINCT device_id) FILTER (above) AS n_devices,
       count(*) FILTER (changes) AS n_changes, count(*) FILTER (changes AND above) AS n_alarms
FROM limits LEFT JOIN flags USING (limit_ppm)
GROUP BY ALL
