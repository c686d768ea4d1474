WITH RECURSIVE marks AS (
    SELECT DISTINCT device_id, date_trunc('minute', ts) AS start,
           [floor(dps_pressure / 20), floor(scd_co2 / 50), floor(scd_humidity / 2)] AS air
    FROM ${distinct_snapshots}
    WHERE isfinite(dps_pressure) AND scd_co2 IS NOT NULL AND isfinite(scd_humidity)
), links AS MATERIALIZED (
    SELECT x.device_id AS a, y.device_id AS b
    FROM marks AS x JOIN marks AS y USING (start, air)
    WHERE x.device_id <> y.device_id
    GROUP BY ALL
    HAVING count(DISTINCT start) >= 5
), reached AS (
    SELECT DISTINCT device_id, device_id AS other FROM cycle_snapshots
    UNION
    SELECT device_id, b FROM reached JOIN links ON a = other
)
SELECT device_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = device_id) AS n_links
FROM reached
GROUP BY device_id
