WITH held (table_name, key_name, key_value) AS (
    SELECT 'app_users', 'auth_uid', auth_uid FROM app_users
    UNION ALL SELECT 'step_feedback', 'id', id FROM step_feedback
    UNION ALL SELECT 'step_feedback', 'step_id,user_id', step_id || '|' || user_id FROM step_feedback
    UNION ALL SELECT 'gps_traces', 'id', id::VARCHAR FROM gps_traces
    UNION ALL SELECT 'track_points', 'source_file,date_str,time_str',
                     source_file || '|' || date_str || '|' || time_str FROM track_points
    UNION ALL SELECT 'frequented_routes', 'user_id,origin_place_id,dest_place_id',
                     user_id || '|' || origin_place_id || '|' || dest_place_id FROM frequented_routes
    UNION ALL SELECT 'road_segment_preferences', 'user_id,segment_id',
                     user_id || '|' || segment_id FROM road_segment_preferences
)
SELECT *, count(*) AS row_count FROM held WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
