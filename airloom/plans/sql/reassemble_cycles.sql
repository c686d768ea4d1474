WITH standard AS (
    SELECT *, list_position(
        [['BH1750', 'illumination'], ['RPR0521RS', 'illumination'], ['RPR0521RS', 'proximity'],
         ['DPS310', 'temperature'], ['DPS310', 'air_pressure'],
         ['SCD41', 'co2'], ['SCD41', 'temperature'], ['SCD41', 'humidity']],
        [upper(sensor), metric]) AS pair
    FROM ${finite_readings}
), marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts, seq) + INTERVAL 1 SECOND AS starts
    FROM standard WHERE pair IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY ts, seq) AS cycle_no
    FROM marked
)
SELECT device_id, min(ts) AS cycle_ts,
       first(value ORDER BY ts, seq) FILTER (pair = 1) AS bh_lux,
       first(value ORDER BY ts, seq) FILTER (pair = 2) AS rpr_lux,
       first(value ORDER BY ts, seq) FILTER (pair = 3) AS rpr_proximity,
       first(value ORDER BY ts, seq) FILTER (pair = 4) AS dps_temperature,
       first(value ORDER BY ts, seq) FILTER (pair = 5) AS dps_pressure,
       first(value ORDER BY ts, seq) FILTER (pair = 6) AS scd_co2,
       first(value ORDER BY ts, seq) FILTER (pair = 7) AS scd_temperature,
       first(value ORDER BY ts, seq) FILTER (pair = 8) AS scd_humidity,
       count(DISTINCT pair)::INT AS n_series, count(*) AS n_readings
FROM numbered
GROUP BY device_id, cycle_no
