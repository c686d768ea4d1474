SELECT frame_id, device_id, ts, block_id,
       c00 + p * (c10 + p * (c20 + p * c30)) + t * c01 + t * p * (c11 + p * c21) AS pressure,
       c0 / 2 + c1 * t AS temperature
FROM ${calibrated_frames}
