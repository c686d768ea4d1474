WITH RECURSIVE light AS MATERIALIZED (
    SELECT * FROM ${stream_trailing_mean} QUALIFY seq = min(seq) OVER (PARTITION BY device_id, ts)
), starts AS (
    SELECT device_id, min(ts) AS ts, false AS emits FROM light GROUP BY device_id
    UNION ALL
    SELECT s.device_id, min(l.ts), true
    FROM starts AS s JOIN light AS l ON l.device_id = s.device_id AND l.ts > s.ts + INTERVAL 30 SECONDS
    GROUP BY s.device_id
)
SELECT seq, device_id, ts, n, mean_value FROM starts JOIN light USING (device_id, ts) WHERE emits
