-- Each user's latest like or dislike of each known step.
SELECT f.*, trip_id, segment_id
FROM step_feedback f JOIN route_steps s ON s.id = step_id
WHERE sentiment IN ('liked', 'disliked')
QUALIFY row_number() OVER (PARTITION BY step_id, user_id ORDER BY created_at DESC, f.id DESC) = 1
