SELECT frame_id, device_id, ts, ps % 4096 AS proximity,
       CASE WHEN 100 * ch1 < 45 * ch0 THEN 1.7743::DOUBLE * ch0
            WHEN 100 * ch1 < 64 * ch0 THEN 4.2785::DOUBLE * ch0 - 1.9548::DOUBLE * ch1
            WHEN 100 * ch1 < 85 * ch0 THEN 0.5926::DOUBLE * ch0 + 0.1185::DOUBLE * ch1
            WHEN ch0 IS NOT NULL THEN 0 END / 2.3::DOUBLE AS lux,
       round_even(lux::VARCHAR::DECIMAL(30, 20), 2)::DOUBLE AS lux_rounded
FROM ${frame_words}
