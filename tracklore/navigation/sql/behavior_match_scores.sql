WITH judged AS (
    SELECT trip_id, t.user_id, distance_meters, signal = 'negative' AS avoided,
           times_traversed > 0 OR EXISTS (
               SELECT 1 FROM trips o JOIN route_steps os ON os.trip_id = o.id
               WHERE o.user_id = t.user_id AND os.segment_id = s.segment_id AND o.id != t.id
                 AND o.status = 'completed' AND o.ended_at < t.created_at
           ) AS familiar
    FROM route_steps s
    JOIN trips t ON t.id = trip_id
    LEFT JOIN road_segment_preferences p ON p.user_id = t.user_id AND p.segment_id = s.segment_id
    WHERE s.segment_id IS NOT NULL AND distance_meters > 0
)
SELECT trip_id, user_id, sum(distance_meters)::DOUBLE AS planned_m,
       sum(if(familiar, distance_meters, 0))::DOUBLE / planned_m AS familiar_share,
       sum(if(avoided, distance_meters, 0))::DOUBLE / planned_m AS avoided_share,
       ((familiar_share + 1 - avoided_share) / 2)::DECIMAL(4, 3) AS match_score
FROM judged
GROUP BY trip_id, user_id
