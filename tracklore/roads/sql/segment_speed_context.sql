-- uses: plan_distances
WITH points AS (
    SELECT DISTINCT user_id, segment_id, d.trip_id, id, speed_mps
    FROM plan_distances d JOIN gps_traces USING (id)
    WHERE distance_m <= 30 AND segment_id IS NOT NULL AND speed_mps BETWEEN 0 AND 150
)
SELECT user_id, segment_id, count(*) AS point_count, count(DISTINCT trip_id) AS trip_count,
       avg(speed_mps) AS mean_speed_mps, avg((speed_mps < 0.5)::INT) AS stopped_share, count(p.id) > 0 AS is_stored
FROM points LEFT JOIN road_segment_preferences p USING (user_id, segment_id)
GROUP BY ALL
