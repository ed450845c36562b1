WITH opinions AS (
    SELECT DISTINCT f.id, trip_id, user_id, created_at, sentiment
    FROM step_feedback f JOIN route_steps s ON s.id = step_id
)
SELECT t.id AS trip_id, t.user_id, count(o.id) AS feedback_count,
       count(*) FILTER (sentiment = 'disliked') AS disliked_count, min(o.created_at) AS first_feedback_at
FROM trips t
LEFT JOIN opinions o ON o.trip_id = t.id AND o.user_id = t.user_id
                    AND epoch_us(o.created_at) - epoch_us(ended_at) BETWEEN 0 AND 86400000000
WHERE status = 'completed' AND ended_at IS NOT NULL
GROUP BY t.id, t.user_id
