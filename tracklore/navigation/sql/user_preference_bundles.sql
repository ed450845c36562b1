SELECT u.id AS user_id,
       coalesce(list(segment_id ORDER BY segment_id) FILTER (signal = 'positive'), []) AS preferred,
       coalesce(list(segment_id ORDER BY segment_id) FILTER (signal = 'negative'), []) AS avoided,
       count(*) FILTER (signal NOT IN ('positive', 'negative')) AS other_segments, max(p.updated_at) AS last_updated
FROM app_users u LEFT JOIN road_segment_preferences p ON p.user_id = u.id
GROUP BY u.id
