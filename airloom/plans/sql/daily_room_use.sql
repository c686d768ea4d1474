WITH slots AS (
    SELECT device_id, time_bucket(INTERVAL 5 MINUTES, ts) AS slot,
           bool_or(value > 5) FILTER (metric = 'proximity') AS occupied,
           bool_and(value > 200) FILTER (sensor = 'BH1750' AND metric = 'illumination') AS lit
    FROM ${finite_readings}
    GROUP BY ALL
)
SELECT device_id, slot::DATE AS reading_date, count(*) AS n_observed,
       count(*) FILTER (occupied) AS n_occupied, count(*) FILTER (lit AND NOT occupied) AS n_lit_vacant,
       n_occupied / n_observed AS occupied_share
FROM slots
WHERE occupied IS NOT NULL
GROUP BY 1, 2
