SELECT * FROM ${all_readings} WHERE isfinite(value)
