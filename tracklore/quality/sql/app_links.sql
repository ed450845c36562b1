-- Every foreign key value of the app tables, with the table that it should name a row of.
SELECT DISTINCT * FROM (
    SELECT 'known_places', id, 'user_id', 'app_users', user_id FROM known_places
    UNION ALL SELECT 'frequented_routes', id, 'user_id', 'app_users', user_id FROM frequented_routes
    UNION ALL SELECT 'frequented_routes', id, 'origin_place_id', 'known_places', origin_place_id FROM frequented_routes
    UNION ALL SELECT 'frequented_routes', id, 'dest_place_id', 'known_places', dest_place_id FROM frequented_routes
    UNION ALL SELECT 'road_segment_preferences', id, 'user_id', 'app_users', user_id FROM road_segment_preferences
    UNION ALL SELECT 'trips', id, 'user_id', 'app_users', user_id FROM trips
    UNION ALL SELECT 'trips', id, 'origin_place_id', 'known_places', origin_place_id FROM trips
    UNION ALL SELECT 'trips', id, 'dest_place_id', 'known_places', dest_place_id FROM trips
    UNION ALL SELECT 'trips', id, 'source_route_id', 'frequented_routes', source_route_id FROM trips
    UNION ALL SELECT 'route_steps', id, 'trip_id', 'trips', trip_id FROM route_steps
    UNION ALL SELECT 'step_feedback', id, 'user_id', 'app_users', user_id FROM step_feedback
    UNION ALL SELECT 'step_feedback', id, 'step_id', 'route_steps', step_id FROM step_feedback
    UNION ALL SELECT 'gps_traces', id::VARCHAR, 'trip_id', 'trips', trip_id FROM gps_traces
) links (table_name, row_id, column_name, parent_table, parent_id)
WHERE parent_id IS NOT NULL
