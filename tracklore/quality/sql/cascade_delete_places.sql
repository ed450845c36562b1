WITH places AS (
    SELECT id FROM known_places WHERE visit_count = 0
), routes AS (
    SELECT id FROM frequented_routes
    WHERE origin_place_id IN (SELECT id FROM places) OR dest_place_id IN (SELECT id FROM places)
)
SELECT t.id, nullif(origin_place_id, o.id) AS origin_place_id, nullif(dest_place_id, d.id) AS dest_place_id,
       nullif(source_route_id, r.id) AS source_route_id, list_count([o.id, d.id, r.id])::INT AS cleared_links
FROM trips t
LEFT JOIN places o ON o.id = origin_place_id
LEFT JOIN places d ON d.id = dest_place_id
LEFT JOIN routes r ON r.id = source_route_id
