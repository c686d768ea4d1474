-- A word and its checksum, with the first byte inverted, divide by the polynomial without remainder.
SELECT device_id, ts::DATE AS frame_date, count(*) AS n_frames,
       count(*) FILTER (ready_poll IS NULL) AS n_not_ready,
       count(*) FILTER (light + ps + w0 + raw_p IS NULL) AS n_bad_length,
       count(*) FILTER (list_max([
           list_reduce(
               [('0x' || scd_hex[start:start + 5])::BIGINT.xor(16711680)] || range(15, -1, -1),
               lambda rest, shift: if(rest >> (shift + 8) = 1, xor(rest, 305 << shift), rest)
           ) FOR start IN [1, 7, 13]
       ]) > 0) AS n_bad_checksum
FROM ${frame_words}
GROUP BY ALL
