SELECT frame_id, device_id, ts, w0 AS co2,
       round_even(-45 + 175 * w1 / 65536, 2) AS temperature,
       round_even(100 * w2 / 65536, 2) AS humidity,
       CASE WHEN w0 IS NULL THEN 'length' END AS error
FROM ${frame_words}
