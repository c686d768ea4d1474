WITH neighbours AS (
    SELECT *, lead(ts) OVER series AS next_ts, lead(value) OVER series AS next_value
    FROM ${readings_without_resends}
    WINDOW series AS (PARTITION BY device_id, sensor, metric ORDER BY ts)
), candidates AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS grid_ts FROM neighbours
)
SELECT device_id, sensor, metric, grid_ts,
       if(grid_ts = ts, value,
          value + (next_value - value) * epoch(grid_ts - ts) / epoch(next_ts - ts)) AS value,
       grid_ts <> ts AS interpolated
FROM candidates
WHERE grid_ts = ts OR (grid_ts > ts AND grid_ts < next_ts AND next_ts <= ts + INTERVAL 300 SECONDS)
