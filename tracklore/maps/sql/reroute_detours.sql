-- uses: directions_saved_routes
WITH calls AS (
    SELECT DISTINCT response_id, user_id, requested_at, origin, destination, waypoint_count, length_m
    FROM map_responses JOIN directions_saved_routes USING (response_id)
    WHERE has_route AND user_id IS NOT NULL AND abs(origin.lat) <= 90 AND abs(origin.lon) <= 180
      AND abs(destination.lat) <= 90 AND abs(destination.lon) <= 180
)
SELECT c.response_id, c.user_id, c.length_m, d.response_id AS direct_response_id, d.length_m AS direct_length_m,
       c.length_m / nullif(d.length_m, 0) AS detour_ratio
FROM calls c
LEFT JOIN calls d ON d.waypoint_count = 0 AND d.user_id = c.user_id AND d.origin = c.origin
                 AND d.destination = c.destination AND d.requested_at <= c.requested_at
WHERE c.waypoint_count = 1
QUALIFY row_number() OVER (PARTITION BY c.response_id ORDER BY d.requested_at DESC, d.response_id DESC) = 1
