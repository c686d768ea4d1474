WITH cycles AS (
    SELECT f.frame_id, f.device_id, f.ts,
           light / 1.2::DOUBLE AS "BH1750/illumination",
           r.lux AS "RPR0521RS/illumination", r.proximity::DOUBLE AS "RPR0521RS/proximity",
           d.temperature AS "DPS310/temperature", d.pressure AS "DPS310/air_pressure",
           w0::DOUBLE AS "SCD41/co2", -45 + 175 * w1 / 65536 AS "SCD41/temperature",
           100 * w2 / 65536 AS "SCD41/humidity"
    FROM ${frame_words} AS f
    JOIN ${decode_rpr0521} AS r USING (frame_id)
    JOIN ${compensate_dps310} AS d USING (frame_id)
    WHERE ready_poll + light + ps + w0 + d.pressure IS NOT NULL
)
SELECT frame_id, 'iot/sensors/' || device_id || '/' || series AS topic, ts, value,
       CASE WHEN series IN ('RPR0521RS/proximity', 'SCD41/co2') THEN value::INT::VARCHAR
            ELSE regexp_replace(
                round_even(value::VARCHAR::DECIMAL(36, 20), 2)::DECIMAL(18, 2)::VARCHAR, '0$', ''
            ) END AS payload
FROM (UNPIVOT cycles ON COLUMNS('/') INTO NAME series VALUE value)
