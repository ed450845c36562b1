-- uses: match_places
SELECT trip_id, m.user_id, m.origin_place_id, m.dest_place_id,
       (SELECT count(*) FROM road_segment_preferences WHERE user_id = m.user_id AND signal = 'positive')
           AS positive_segments,
       (SELECT count(*) FROM road_segment_preferences WHERE user_id = m.user_id AND signal = 'negative')
           AS negative_segments,
       coalesce((SELECT list(id ORDER BY id) FROM frequented_routes
                 WHERE user_id = m.user_id AND origin_place_id = m.origin_place_id), []) AS route_ids,
       r.id AS pair_route_id, r.behavior_profile AS pair_profile
FROM match_places m LEFT JOIN frequented_routes r USING (user_id, origin_place_id, dest_place_id)
WHERE trip_id IN (SELECT id FROM trips WHERE status = 'in_progress')
