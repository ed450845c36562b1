-- uses: directions_saved_routes, drawable_roads
WITH calls AS (
    SELECT DISTINCT response_id, user_id, requested_at, origin, destination, waypoint_count, coordinates
    FROM map_responses JOIN directions_saved_routes USING (response_id)
    WHERE has_route AND user_id IS NOT NULL AND abs(origin.lat) <= 90 AND abs(origin.lon) <= 180
      AND abs(destination.lat) <= 90 AND abs(destination.lon) <= 180
), saved AS (
    SELECT user_id, response_id, first_value(response_id) OVER (
               PARTITION BY user_id, origin, destination ORDER BY waypoint_count, requested_at DESC, response_id DESC
           ) AS proposal_id
    FROM calls
    QUALIFY row_number() OVER (
        PARTITION BY user_id, origin, destination ORDER BY requested_at DESC, response_id DESC
    ) = 1
), arcs AS (
    SELECT response_id, a, radians(a[2]) AS lat1, radians(b[2]) AS lat2, radians(b[1] - a[1]) AS span,
           2 * asin(sqrt(sin((lat2 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat2) * sin(span / 2) ^ 2)) AS arc,
           atan2(sin(span) * cos(lat2), cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(span)) AS bearing
    FROM (
        SELECT response_id, unnest(coordinates[:-2]) AS a, unnest(coordinates[2:]) AS b FROM calls
        WHERE list_bool_and([abs(pair[1]) <= 180 AND abs(pair[2]) <= 90 FOR pair IN coordinates])
    )
), vertices AS (
    SELECT segment_id, len(list_distinct(geometry)) AS spots, unnest(list_distinct(geometry)) AS vertex
    FROM drawable_roads
    WHERE spots > 1
), paired AS (
    SELECT response_id, segment_id, spots, vertex, arc, radians(vertex.lat) AS lat3,
           radians(vertex.lon - a[1]) AS from_a,
           2 * asin(sqrt(sin((lat3 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat3) * sin(from_a / 2) ^ 2)) AS to_a,
           2 * asin(sqrt(sin((lat3 - lat2) / 2) ^ 2 + cos(lat2) * cos(lat3) * sin((from_a - span) / 2) ^ 2)) AS to_b,
           atan2(sin(from_a) * cos(lat3), cos(lat1) * sin(lat3) - sin(lat1) * cos(lat3) * cos(from_a)) - bearing
               AS angle
    FROM vertices JOIN arcs ON radians(vertex.lat) BETWEEN lat1 - arc - 0.00001 AND lat1 + arc + 0.00001
), uses AS (
    SELECT response_id AS call_id, segment_id FROM paired
    WHERE 6371000 * CASE WHEN arc > 0 AND atan2(sin(to_a) * cos(angle), cos(to_a)) BETWEEN 0 AND arc
                         THEN abs(asin(sin(to_a) * sin(angle))) ELSE least(to_a, to_b) END <= 10
    GROUP BY response_id, segment_id, spots
    HAVING count(DISTINCT vertex) = spots
), per_route AS (
    SELECT user_id, segment_id, bool_or(call_id = response_id) AS is_saved, bool_or(call_id = proposal_id) AS proposed
    FROM saved JOIN uses ON call_id IN (response_id, proposal_id)
    GROUP BY user_id, segment_id, response_id
)
SELECT user_id, segment_id, count(*) FILTER (is_saved AND proposed) AS kept_routes,
       count(*) FILTER (NOT proposed) AS chosen_routes, count(*) FILTER (NOT is_saved) AS dropped_routes,
       ['negative', 'neutral', 'positive'][2 + sign(chosen_routes - dropped_routes)] AS signal,
       NOT EXISTS (
           FROM road_segment_preferences p WHERE p.user_id = r.user_id AND p.segment_id = r.segment_id
       ) AS is_new
FROM per_route r
GROUP BY user_id, segment_id
