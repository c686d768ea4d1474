WITH vacant AS (
    SELECT device_id, date_trunc('minute', ts) AS start, avg(scd_co2) - 420 AS excess
    FROM ${distinct_snapshots}
    WHERE scd_co2 BETWEEN 300 AND 5000 AND rpr_proximity IS NOT NULL
    GROUP BY ALL
    HAVING max(rpr_proximity) <= 5
)
SELECT x.device_id, count(*) AS n_pairs, sum(x.excess * y.excess) / sum(x.excess * x.excess) AS retention,
       CASE WHEN retention > 0 AND retention < 1 THEN -60 * ln(retention) END AS air_changes
FROM vacant AS x JOIN vacant AS y ON y.device_id = x.device_id AND y.start = x.start + INTERVAL 1 MINUTE
WHERE x.excess > 100
GROUP BY x.device_id
HAVING n_pairs >= 3
