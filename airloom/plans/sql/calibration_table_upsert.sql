SELECT * EXCLUDE (coef_hex, osr_p, osr_t)
FROM ${valid_blocks}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, block_id DESC) = 1
