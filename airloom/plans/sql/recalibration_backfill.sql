WITH newest AS (
    SELECT * FROM ${valid_blocks}
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, block_id DESC) = 1
), changed AS (
    SELECT f.frame_id, if(f.block_id IS NULL, 'insert', 'update') AS action,
           n.* EXCLUDE (device_id, ts),
           raw_p / coalesce(f.scale_p, n.scale_p) AS p, raw_t / coalesce(f.scale_t, n.scale_t) AS t
    FROM ${calibrated_frames} AS f JOIN newest AS n USING (device_id)
    WHERE raw_p IS NOT NULL AND f.coef_hex IS DISTINCT FROM n.coef_hex
)
SELECT frame_id, device_id, ts, action, pressure AS old_pressure,
       c00 + p * (c10 + p * (c20 + p * c30)) + t * c01 + t * p * (c11 + p * c21) AS new_pressure,
       temperature AS old_temperature, c0 / 2 + c1 * t AS new_temperature
FROM changed JOIN ${compensate_dps310} AS stored USING (frame_id)
