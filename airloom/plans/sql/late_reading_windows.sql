WITH clocked AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM ${finite_readings}
), windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, ts) + to_seconds(unnest([10, 20, 30])) AS window_end
    FROM clocked
), judged AS (
    SELECT *, CASE WHEN clock IS NULL OR window_end > clock THEN value END AS counted FROM windowed
)
SELECT sensor, metric, window_end, count(counted) AS n, avg(counted) AS avg_value,
       min(counted) AS min_value, max(counted) AS max_value, count(*) - count(counted) AS n_late
FROM judged
GROUP BY ALL
HAVING n > 0
