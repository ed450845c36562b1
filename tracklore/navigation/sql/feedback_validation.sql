SELECT f.id, s.trip_id, copies,
       CASE WHEN sentiment NOT IN ('liked', 'disliked') THEN 'bad_sentiment'
            WHEN s.id IS NULL THEN 'unknown_step'
            WHEN t.id IS NULL THEN 'unknown_trip'
            WHEN t.user_id != f.user_id THEN 'not_own_trip'
            WHEN status != 'completed' OR f.created_at < ended_at THEN 'before_arrival'
            WHEN EXISTS (
                SELECT 1 FROM step_feedback o
                WHERE o.step_id = f.step_id AND o.user_id = f.user_id AND o.sentiment IN ('liked', 'disliked')
                  AND (o.created_at > f.created_at OR o.created_at = f.created_at AND o.id > f.id)
            ) THEN 'superseded'
            ELSE 'ok' END AS verdict
FROM (SELECT *, count(*) AS copies FROM step_feedback GROUP BY ALL) f
LEFT JOIN route_steps s ON s.id = f.step_id
LEFT JOIN trips t ON t.id = s.trip_id
