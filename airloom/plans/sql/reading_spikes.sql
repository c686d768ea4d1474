WITH judged AS (
    SELECT *, list(value) OVER (PARTITION BY device_id, sensor, metric ORDER BY ts, seq
                                ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS around
    FROM ${finite_readings}
    WHERE metric <> 'proximity'
    QUALIFY len(around) = 21
), centred AS (
    SELECT *, list_sort(around)[11] AS local_median FROM judged
)
SELECT * EXCLUDE (around), list_sort([abs(x - local_median) FOR x IN around])[11] AS local_mad
FROM centred
WHERE local_mad > 0 AND abs(value - local_median) > 10 * local_mad
