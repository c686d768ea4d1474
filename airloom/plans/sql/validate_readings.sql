SELECT device_id, upper(r.sensor) AS sensor, r.metric,
       CASE WHEN c.sensor IS NULL THEN 'unknown_series'
            WHEN value IS NULL THEN 'missing'
            WHEN NOT isfinite(value) THEN 'not_finite'
            WHEN value < min_valid OR value > max_valid THEN 'out_of_range'
            ELSE 'ok' END AS status,
       count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM ${all_readings} AS r
LEFT JOIN series_catalog AS c ON c.sensor = upper(r.sensor) AND c.metric = r.metric
GROUP BY 1, 2, 3, 4
