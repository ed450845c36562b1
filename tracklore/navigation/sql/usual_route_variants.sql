-- uses: finished_trips
WITH paths AS (
    SELECT user_id, origin_place_id, dest_place_id, trip_id, list(segment_id ORDER BY step_index, id) AS path
    FROM finished_trips JOIN route_steps USING (trip_id)
    WHERE origin_place_id IS NOT NULL AND dest_place_id IS NOT NULL AND segment_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, origin_place_id, dest_place_id, (sum(count(*)) OVER pair)::BIGINT AS trip_count,
       count(*) OVER pair AS variant_count, path AS usual_segments, count(*) AS usual_trips,
       min(trip_id) AS sample_trip_id
FROM paths
GROUP BY user_id, origin_place_id, dest_place_id, path
WINDOW pair AS (PARTITION BY user_id, origin_place_id, dest_place_id)
QUALIFY row_number() OVER (pair ORDER BY usual_trips DESC, sample_trip_id) = 1
