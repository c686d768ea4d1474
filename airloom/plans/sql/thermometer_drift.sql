SELECT device_id, count(*) AS n, avg(diff) AS mean_diff, median(diff) AS median_diff,
       max(abs(diff)) AS max_abs_diff,
       CASE WHEN max(ts) >= min(ts) + INTERVAL 1 HOUR THEN regr_slope(diff, days) END AS drift_per_day
FROM (
    SELECT *, scd_temperature - dps_temperature AS diff,
           (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY device_id)) / 86400e6 AS days
    FROM ${distinct_snapshots}
    WHERE scd_temperature BETWEEN -30 AND 60 AND dps_temperature BETWEEN -30 AND 60
      -- Parquet statistics ignore NaN, and DuckDB skips a range check that they seem to settle.
      AND isfinite(scd_temperature - dps_temperature)
)
GROUP BY device_id
