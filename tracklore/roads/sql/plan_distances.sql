-- The distance from each breadcrumb of a completed trip to each arc of its plan, by the cross-track formula.
-- uses: breadcrumb_clean, step_arcs
WITH paired AS (
    SELECT c.*, user_id, segment_id, arc, radians(c.lat) AS lat3, radians(c.lon - a.lon) AS from_a,
           2 * asin(sqrt(sin((lat3 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat3) * sin(from_a / 2) ^ 2)) AS to_a,
           2 * asin(sqrt(sin((lat3 - lat2) / 2) ^ 2 + cos(lat2) * cos(lat3) * sin((from_a - span) / 2) ^ 2)) AS to_b,
           atan2(sin(from_a) * cos(lat3), cos(lat1) * sin(lat3) - sin(lat1) * cos(lat3) * cos(from_a)) - bearing
               AS angle
    FROM breadcrumb_clean c JOIN step_arcs USING (trip_id) JOIN trips t ON t.id = trip_id
    WHERE status = 'completed'
)
SELECT trip_id, user_id, id, recorded_at, point_index, segment_id,
       6371000 * CASE WHEN arc > 0 AND atan2(sin(to_a) * cos(angle), cos(to_a)) BETWEEN 0 AND arc
                      THEN abs(asin(sin(to_a) * sin(angle))) ELSE least(to_a, to_b) END AS distance_m
FROM paired
