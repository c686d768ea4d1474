WITH slotted AS (
    SELECT *, unnest(['5min', 'hour', 'day']) AS tier,
           time_bucket(to_minutes(unnest([5, 60, 1440])), ts) AS slot_start
    FROM ${finite_readings}
)
SELECT tier, if(grouping(device_id) = 1, 'fleet', 'device') AS scope,
       coalesce(device_id, '') AS device_id, sensor, metric, slot_start,
       count(*) AS n, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM slotted
GROUP BY tier, sensor, metric, slot_start, ROLLUP (slotted.device_id)
