WITH last_trips AS (
    SELECT user_id, id AS trip_id FROM trips
    WHERE status = 'completed' AND ended_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ended_at DESC, id DESC) = 1
)
SELECT user_id, trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at, id) - 1 AS crumb_index,
       id, recorded_at, location, accuracy_m, speed_mps, heading_deg
FROM (SELECT DISTINCT * FROM gps_traces) JOIN last_trips USING (trip_id)
