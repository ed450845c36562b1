-- uses: match_places, behavior_match_scores
WITH settled AS (
    SELECT t AS stored, m.origin_place_id, m.dest_place_id, s.match_score,
           coalesce(
               (SELECT r.id FROM frequented_routes r WHERE r.id = t.source_route_id AND r.user_id = t.user_id),
               (SELECT min(r.id) FROM frequented_routes r WHERE r.user_id = t.user_id
                   AND r.origin_place_id = m.origin_place_id AND r.dest_place_id = m.dest_place_id)
           ) AS source_route_id
    FROM trips t JOIN match_places m ON m.trip_id = t.id LEFT JOIN behavior_match_scores s ON s.trip_id = t.id
)
SELECT stored.id, stored.user_id, origin_place_id, dest_place_id, source_route_id,
       coalesce(stored.behavior_match_score, match_score) AS behavior_match_score,
       stored.behavior_match_score IS NULL AND match_score IS NOT NULL AS score_filled,
       (origin_place_id IS DISTINCT FROM stored.origin_place_id)::INT
           + (dest_place_id IS DISTINCT FROM stored.dest_place_id)::INT
           + (source_route_id IS DISTINCT FROM stored.source_route_id)::INT AS changed_links
FROM settled
