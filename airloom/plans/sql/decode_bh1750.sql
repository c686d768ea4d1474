SELECT frame_id, device_id, ts, light / 1.2::DOUBLE AS lux FROM ${frame_words}
