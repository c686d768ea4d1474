WITH readings AS (
    SELECT device_id, ts, unnest(['air_pressure', 'temperature']) AS metric,
           unnest([pressure, temperature]) AS value
    FROM ${compensate_dps310}
    WHERE pressure IS NOT NULL AND frame_id IN (SELECT frame_id FROM ${ready_cycles})
)
SELECT device_id, metric, time_bucket(INTERVAL 30 SECONDS, ts) + to_seconds(30 * k) AS window_end,
       count(*) AS n, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(range(1, 11)) AS k FROM readings)
GROUP BY ALL
