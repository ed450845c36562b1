-- uses: stream_trip_progress, stream_place_arrivals, stream_driving_sessions, stream_trip_reviews
-- uses: stream_route_upsert, stream_feedback_tallies
WITH owned AS (
    SELECT if(abs(location.lat) <= 90 AND abs(location.lon) <= 180, 'breadcrumbs', 'quarantine') AS table_name, user_id
    FROM (SELECT DISTINCT ON (id) * FROM gps_traces) g JOIN trips t ON t.id = g.trip_id
    UNION ALL SELECT 'progress', user_id FROM stream_trip_progress JOIN trips t ON t.id = trip_id
    UNION ALL SELECT 'arrivals', user_id FROM stream_place_arrivals
    UNION ALL SELECT 'sessions', user_id FROM stream_driving_sessions
    UNION ALL SELECT 'reviews', user_id FROM stream_trip_reviews
    UNION ALL SELECT 'routes', user_id FROM stream_route_upsert
    UNION ALL SELECT 'preferences', user_id FROM stream_feedback_tallies
)
SELECT table_name, user_id, count(*) AS rows_before,
       if(user_id IN (SELECT id FROM app_users WHERE auth_uid IS NULL), 0, count(*)) AS rows_after
FROM owned
GROUP BY table_name, user_id
