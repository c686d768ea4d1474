WITH flags AS (
    SELECT *, coalesce(
        last_value(CASE WHEN value > 700 THEN 'yes' WHEN value <= 650 THEN 'no' END IGNORE NULLS)
            OVER (PARTITION BY device_id ORDER BY ts, seq),
        'no') AS flag
    FROM ${co2_readings}
)
SELECT * FROM flags
QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY device_id ORDER BY ts, seq)
