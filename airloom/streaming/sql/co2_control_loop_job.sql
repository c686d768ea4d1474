SELECT frame_id, device_id, ts, w0 AS co2, if(w0 > 700, 'yes', 'no') AS flag,
       'iot/actuators/' || device_id || '/co2_threshold/crossed' AS topic,
       if(w0 > 700, 'blink', 'off') AS command
FROM ${frame_words}
WHERE ready_poll IS NOT NULL AND w0 IS NOT NULL
QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY device_id ORDER BY ts, frame_id)
