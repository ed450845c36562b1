SELECT 'track_points' AS table_name, unnest(['latitude', 'longitude', 'date_str', 'time_str']) AS column_name,
       'not_null' AS rule, count(*) AS checked_rows,
       unnest([count(*) FILTER (latitude IS NULL OR isnan(latitude)),
               count(*) FILTER (longitude IS NULL OR isnan(longitude)),
               count(*) - count(date_str), count(*) - count(time_str)]) AS violations
FROM track_points
UNION ALL
SELECT 'trips', 'status', 'enum', count(*), count(*) FILTER (status NOT IN ('in_progress', 'completed', 'cancelled'))
FROM trips
UNION ALL
SELECT 'step_feedback', 'sentiment', 'enum', count(*), count(*) FILTER (sentiment NOT IN ('liked', 'disliked'))
FROM step_feedback
UNION ALL
SELECT 'road_segment_preferences', 'signal', 'enum', count(*),
       count(*) FILTER (signal NOT IN ('positive', 'negative', 'neutral'))
FROM road_segment_preferences
UNION ALL
SELECT 'route_steps', 'maneuver', 'enum', count(*), count(*) FILTER (maneuver NOT IN (
    -- The maneuvers that a step may have.
    'depart', 'turn_left', 'turn_right', 'turn_slight_left', 'turn_slight_right', 'turn_sharp_left',
    'turn_sharp_right', 'straight', 'u_turn', 'ramp', 'merge', 'fork', 'roundabout', 'arrive'))
FROM route_steps
