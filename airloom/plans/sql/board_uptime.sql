WITH active AS (SELECT DISTINCT device_id, date_trunc('minute', ts) AS minute FROM ${all_readings}),
outages AS (
    SELECT device_id, minute + INTERVAL 1 MINUTE AS since,
           lead(minute) OVER (PARTITION BY device_id ORDER BY minute) AS until
    FROM active
    QUALIFY since < until
), parts AS (
    SELECT device_id, day, date_diff('minute', greatest(since, day), least(until, day + INTERVAL 1 DAY)) AS missed
    FROM (SELECT *, unnest(range(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS day FROM outages)
    UNION ALL
    SELECT device_id, minute, 0 FROM active
)
SELECT device_id, day::DATE AS reading_date, count(*) FILTER (missed = 0) AS active_minutes,
       count(*) FILTER (missed > 0) AS n_outages, max(missed) AS longest_outage_minutes
FROM parts
GROUP BY ALL
