-- uses: finished_trips
SELECT id, p.user_id, count(trip_id) AS new_visits, min(p.visit_count) + count(trip_id) AS visit_count,
       max(greatest(p.last_visited, ended_at)) AS last_visited,
       if(count(trip_id) > 0, TIMESTAMPTZ '2025-02-01 00:00:00+00', min(p.updated_at)) AS updated_at
FROM known_places p LEFT JOIN finished_trips ON dest_place_id = id
GROUP BY id, p.user_id
