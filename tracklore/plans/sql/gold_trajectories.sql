-- uses: silver_traces, silver_trips
SELECT p.user_id, source_file, recorded_at, latitude, longitude, altitude_m,
       if(p.speed_mps > 150, NULL, p.speed_mps) AS speed_mps, heading_deg,
       if(p.speed_mps > 150, NULL, p.step_distance_m) AS step_distance_m, point_index,
       recorded_at = started_at AS is_trip_start, recorded_at = ended_at AS is_trip_end,
       distance_m AS trip_distance_m, duration_s AS trip_duration_s, p.transport_mode
FROM silver_traces p JOIN silver_trips USING (source_file)
