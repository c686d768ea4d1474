-- Each frame with the block in force, if any, and its scaled raw values.
SELECT f.*, b.* EXCLUDE (device_id, ts), raw_p / scale_p AS p, raw_t / scale_t AS t
FROM ${frame_words} AS f
LEFT JOIN ${valid_blocks} AS b ON b.device_id = f.device_id AND b.ts <= f.ts
QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY b.ts DESC, block_id DESC) = 1
