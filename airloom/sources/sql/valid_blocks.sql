SELECT device_id, block_id, make_timestamp(epoch_us(ts)) AS ts,
       xor(('0x' || h[1:3])::INT, 2048) - 2048 AS c0,
       xor(('0x' || h[4:6])::INT, 2048) - 2048 AS c1,
       xor(('0x' || h[7:11])::INT, 524288) - 524288 AS c00,
       xor(('0x' || h[12:16])::INT, 524288) - 524288 AS c10,
       xor(('0x' || h[17:20])::INT, 32768) - 32768 AS c01,
       xor(('0x' || h[21:24])::INT, 32768) - 32768 AS c11,
       xor(('0x' || h[25:28])::INT, 32768) - 32768 AS c20,
       xor(('0x' || h[29:32])::INT, 32768) - 32768 AS c21,
       xor(('0x' || h[33:36])::INT, 32768) - 32768 AS c30,
       [524288, 1572864, 3670016, 7864320, 253952, 516096, 1040384, 2088960][p + 1] AS scale_p,
       [524288, 1572864, 3670016, 7864320][t % 4 + 1] AS scale_t,
       h AS coef_hex, p AS osr_p, t AS osr_t
FROM (
    SELECT *, hex(coef) AS h, coalesce(osr_p, 0) & 7 AS p, coalesce(osr_t, 0) & 7 AS t
    FROM calibration_blocks
    WHERE octet_length(coef) = 18
)
