SELECT seq, file_id, device_id, upper(sensor) AS sensor, metric, ts, value
FROM ${parse_lines_lenient} AS parsed JOIN envelope_lines USING (seq)
QUALIFY count(error) OVER (PARTITION BY file_id) = 0
