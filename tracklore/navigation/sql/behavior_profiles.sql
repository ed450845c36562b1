-- uses: finished_trips, typed_steps, breadcrumb_clean
WITH paired AS (
    SELECT *, [user_id, origin_place_id, dest_place_id] AS pair, hour(started_at AT TIME ZONE 'UTC')::INT AS hour,
           (SELECT radians(arg_max(step_heading_deg, point_index)) FROM breadcrumb_clean b
            WHERE b.trip_id = t.trip_id AND step_distance_m >= 10) AS entry
    FROM finished_trips t
    WHERE origin_place_id IS NOT NULL AND dest_place_id IS NOT NULL
), steps AS (
    SELECT pair, turn, road_type FROM paired JOIN typed_steps USING (trip_id)
)
SELECT user_id, origin_place_id, dest_place_id, count(*) AS trip_count,
       (SELECT avg((turn = 'left')::INT) FROM steps WHERE pair = p.pair AND turn != 'u_turn') AS left_turn_share,
       (SELECT count(*) FROM steps WHERE pair = p.pair AND turn = 'u_turn') AS u_turns,
       (SELECT road_type FROM steps WHERE pair = p.pair AND road_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS road_type,
       (SELECT hour FROM paired WHERE pair = p.pair AND hour IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS typical_hour,
       CASE WHEN sqrt(avg(sin(entry)) ^ 2 + avg(cos(entry)) ^ 2) >= 1e-6
            THEN (degrees(atan2(avg(sin(entry)), avg(cos(entry)))) + 360) % 360 END AS entry_heading_deg
FROM paired p
GROUP BY user_id, origin_place_id, dest_place_id, pair
