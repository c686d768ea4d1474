WITH cycles AS (
    SELECT snapshot_id, device_id, ts, bh_lux AS "BH1750-illumination",
           rpr_lux AS "RPR0521RS-illumination", rpr_proximity::DOUBLE AS "RPR0521RS-proximity",
           dps_temperature AS "DPS310-temperature", dps_pressure AS "DPS310-air_pressure",
           scd_co2::DOUBLE AS "SCD41-co2", scd_temperature AS "SCD41-temperature",
           scd_humidity AS "SCD41-humidity"
    FROM ${distinct_snapshots}
)
SELECT snapshot_id, 'iot-sensors-' || device_id || '-' || series AS topic, ts,
       CASE WHEN series IN ('RPR0521RS-proximity', 'SCD41-co2') THEN value::BIGINT::VARCHAR
            ELSE regexp_replace(
                round_even(value::VARCHAR::DECIMAL(36, 20), 2)::DECIMAL(18, 2)::VARCHAR, '0$', ''
            ) END AS payload
FROM (UNPIVOT cycles ON COLUMNS('-') INTO NAME series VALUE value)
WHERE isfinite(value)
