WITH strengths AS (
    SELECT snapshot_id, CASE WHEN ts < lag(ts) OVER board + INTERVAL 30 SECONDS
                             THEN least(rpr_proximity, lag(rpr_proximity) OVER board) END AS strength
    FROM ${distinct_snapshots}
    WHERE rpr_proximity IS NOT NULL
    WINDOW board AS (PARTITION BY device_id ORDER BY ts, snapshot_id)
), labelled AS (
    SELECT strength, min(occupied) AS occupied
    FROM strengths JOIN occupancy_labels USING (snapshot_id)
    GROUP BY snapshot_id, strength
    HAVING min(occupancy_labels.occupied) = max(occupancy_labels.occupied)
), limits AS (
    SELECT 5::BIGINT AS proximity_limit UNION SELECT strength FROM labelled WHERE strength IS NOT NULL
), counted AS (
    SELECT proximity_limit,
           count(*) FILTER (occupied AND strength > proximity_limit) AS n_true,
           count(*) FILTER (NOT occupied AND strength > proximity_limit) AS n_false,
           count(*) FILTER (occupied) - n_true AS n_missed,
           count(*) FILTER (NOT occupied) - n_false AS n_quiet
    FROM limits LEFT JOIN labelled ON true
    GROUP BY proximity_limit
)
SELECT *, n_true / nullif(n_true + n_false, 0) AS "precision", n_true / nullif(n_true + n_missed, 0) AS recall,
       row_number() OVER (ORDER BY n_true + n_quiet DESC, proximity_limit) = 1 AS best
FROM counted
