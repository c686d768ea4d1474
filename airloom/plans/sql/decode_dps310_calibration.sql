SELECT * EXCLUDE (coef_hex, osr_p, osr_t) FROM ${valid_blocks}
