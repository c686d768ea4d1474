-- The numbers in each frame's registers; null where a register is not of its proper length.
WITH digits AS (
    SELECT frame_id, device_id, make_timestamp(epoch_us(ts)) AS ts, polls,
           CASE WHEN octet_length(bh) = 2 THEN hex(bh) END AS b,
           CASE WHEN octet_length(rpr) = 6 THEN hex(rpr) END AS r,
           CASE WHEN octet_length(scd) = 9 THEN hex(scd) END AS s,
           CASE WHEN octet_length(dps_p) = 3 AND octet_length(dps_t) = 3
                THEN hex(dps_p) || hex(dps_t) END AS d
    FROM sensor_frames
)
SELECT frame_id, device_id, ts, s AS scd_hex,
       ('0x' || b)::INT AS light,
       ('0x' || r[3:4] || r[1:2])::INT AS ps,
       ('0x' || r[7:8] || r[5:6])::INT AS ch0,
       ('0x' || r[11:12] || r[9:10])::INT AS ch1,
       ('0x' || s[1:4])::INT AS w0, ('0x' || s[7:10])::INT AS w1, ('0x' || s[13:16])::INT AS w2,
       xor(('0x' || d[1:6])::INT, 8388608) - 8388608 AS raw_p,
       xor(('0x' || d[7:12])::INT, 8388608) - 8388608 AS raw_t,
       list_position(
           [('0x0' || hex(reply)[3:4])::INT % 8 > 0 FOR reply IN polls[1:10]], true
       )::INT AS ready_poll
FROM digits
