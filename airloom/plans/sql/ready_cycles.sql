SELECT frame_id, device_id, ts, ready_poll FROM ${frame_words} WHERE ready_poll IS NOT NULL
