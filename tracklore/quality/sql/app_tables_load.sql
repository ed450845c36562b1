WITH users AS (
    SELECT id, if(EXISTS (
        FROM app_users later WHERE later.auth_uid = u.auth_uid AND (later.created_at, later.id) > (u.created_at, u.id)
    ), 'duplicate', NULL) AS fault, false AS flawed
    FROM app_users u
), good_users AS (SELECT id FROM users WHERE fault IS NULL),
places AS (
    SELECT id, CASE WHEN (abs(location.lat) <= 90 AND abs(location.lon) <= 180) IS NOT TRUE THEN 'bad_location'
                    WHEN user_id NOT IN (FROM good_users) THEN 'no_parent' END AS fault, false AS flawed
    FROM known_places
), good_places AS (SELECT id FROM places WHERE fault IS NULL),
broken_lines AS (
    SELECT table_name, id FROM (
        SELECT 'routes' AS table_name, id, geometry FROM frequented_routes
        UNION ALL SELECT 'preferences', id, geometry FROM road_segment_preferences
        UNION ALL SELECT 'steps', id, geometry FROM route_steps
    )
    WHERE greatest(2, len(geometry)) > len(list_filter(geometry, lambda v: abs(v.lat) <= 90 AND abs(v.lon) <= 180))
), routes AS (
    SELECT id, coalesce(early, if(row_number() OVER (
        PARTITION BY early, user_id, origin_place_id, dest_place_id ORDER BY created_at DESC, id DESC
    ) > 1, 'duplicate', NULL)) AS fault, id IN (SELECT id FROM broken_lines WHERE table_name = 'routes') AS flawed
    FROM (
        SELECT *, CASE WHEN NOT json_valid(behavior_profile) THEN 'bad_json'
                       WHEN user_id NOT IN (FROM good_users) OR origin_place_id NOT IN (FROM good_places)
                         OR dest_place_id NOT IN (FROM good_places) THEN 'no_parent' END AS early
        FROM frequented_routes
    )
), preferences AS (
    SELECT id, coalesce(early, if(row_number() OVER (
        PARTITION BY early, user_id, segment_id ORDER BY updated_at DESC, id DESC
    ) > 1, 'duplicate', NULL)) AS fault, id IN (SELECT id FROM broken_lines WHERE table_name = 'preferences') AS flawed
    FROM (
        SELECT *, CASE WHEN signal NOT IN ('positive', 'negative', 'neutral') THEN 'bad_enum'
                       WHEN NOT json_valid(context) THEN 'bad_json'
                       WHEN user_id NOT IN (FROM good_users) THEN 'no_parent' END AS early
        FROM road_segment_preferences
    )
), journeys AS (
    SELECT id, CASE WHEN status NOT IN ('in_progress', 'completed', 'cancelled') THEN 'bad_enum'
                    WHEN user_id NOT IN (FROM good_users) THEN 'no_parent' END AS fault,
           origin_place_id NOT IN (FROM good_places) OR dest_place_id NOT IN (FROM good_places)
           OR source_route_id NOT IN (SELECT id FROM routes WHERE fault IS NULL)
           OR list_bool_or([
               p IS NOT NULL AND (abs(p.lat) <= 90 AND abs(p.lon) <= 180) IS NOT TRUE FOR p IN [origin, destination]
           ]) AS flawed
    FROM trips
), good_trips AS (SELECT id FROM journeys WHERE fault IS NULL),
steps AS (
    SELECT id, CASE WHEN NOT regexp_full_match(maneuver,
                        'depart|turn_(slight_|sharp_)?(left|right)|straight|u_turn|ramp|merge|fork|roundabout|arrive'
                    ) THEN 'bad_enum'
                    WHEN NOT json_valid(attributes) THEN 'bad_json'
                    WHEN trip_id NOT IN (FROM good_trips) THEN 'no_parent' END AS fault,
           id IN (SELECT id FROM broken_lines WHERE table_name = 'steps') AS flawed
    FROM route_steps
), feedback AS (
    SELECT id, coalesce(early, if(row_number() OVER (
        PARTITION BY early, step_id, user_id ORDER BY created_at DESC, id DESC
    ) > 1, 'duplicate', NULL)) AS fault, false AS flawed
    FROM (
        SELECT DISTINCT *, CASE WHEN sentiment NOT IN ('liked', 'disliked') THEN 'bad_enum'
                                WHEN user_id NOT IN (FROM good_users)
                                  OR step_id NOT IN (SELECT id FROM steps WHERE fault IS NULL) THEN 'no_parent'
                           END AS early
        FROM step_feedback
    )
), breadcrumbs AS (
    SELECT DISTINCT id::VARCHAR AS id,
           CASE WHEN (abs(location.lat) <= 90 AND abs(location.lon) <= 180) IS NOT TRUE THEN 'bad_location'
                WHEN trip_id NOT IN (FROM good_trips) THEN 'no_parent' END AS fault, false AS flawed
    FROM gps_traces
)
SELECT table_name, id AS row_id, coalesce(fault, if(flawed, 'mended', 'loaded')) AS outcome
FROM (
    SELECT 'app_users' AS table_name, * FROM users
    UNION ALL SELECT 'known_places', * FROM places
    UNION ALL SELECT 'frequented_routes', * FROM routes
    UNION ALL SELECT 'road_segment_preferences', * FROM preferences
    UNION ALL SELECT 'trips', * FROM journeys
    UNION ALL SELECT 'route_steps', * FROM steps
    UNION ALL SELECT 'step_feedback', * FROM feedback
    UNION ALL SELECT 'gps_traces', * FROM breadcrumbs
)
