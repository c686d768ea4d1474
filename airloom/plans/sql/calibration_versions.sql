WITH kept AS (
    SELECT * FROM ${valid_blocks} QUALIFY block_id = max(block_id) OVER (PARTITION BY device_id, ts)
), marked AS (
    SELECT *, (coef_hex, osr_p, osr_t) IS DISTINCT FROM
              lag((coef_hex, osr_p, osr_t)) OVER (PARTITION BY device_id ORDER BY ts) AS starts
    FROM kept
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY device_id ORDER BY ts)::INT AS version_no
    FROM marked
)
SELECT device_id, version_no, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY device_id ORDER BY version_no) AS valid_to,
       coef_hex, osr_p, osr_t, count(*) AS n_reads
FROM numbered
GROUP BY device_id, version_no, coef_hex, osr_p, osr_t
