-- uses: finished_trips
WITH evidence AS (
    SELECT user_id, origin_place_id, dest_place_id, trip_count AS weight, distance_meters::DOUBLE AS meters,
           duration_seconds::DOUBLE AS seconds, updated_at AS stored_at
    FROM frequented_routes
    UNION ALL
    SELECT user_id, origin_place_id, dest_place_id, 1,
           (SELECT sum(distance_meters) FROM route_steps s WHERE s.trip_id = t.trip_id),
           CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END, NULL
    FROM finished_trips t
    WHERE origin_place_id IS NOT NULL AND dest_place_id IS NOT NULL
)
SELECT user_id, origin_place_id, dest_place_id, sum(weight)::BIGINT AS trip_count,
       sum(meters * weight) / nullif(sum(weight) FILTER (meters IS NOT NULL), 0) AS mean_distance_m,
       sum(seconds * weight) / nullif(sum(weight) FILTER (seconds IS NOT NULL), 0) AS mean_duration_s,
       count(stored_at) = 0 AS is_new,
       if(count(*) > count(stored_at), TIMESTAMPTZ '2025-02-01 00:00:00+00', min(stored_at)) AS updated_at
FROM evidence
GROUP BY ALL
