-- uses: gold_trajectories, warehouse_point_load, warehouse_trip_load
SELECT p.* EXCLUDE (overflow) REPLACE (g.speed_mps::DECIMAL(6, 3) AS speed_mps), is_trip_start, is_trip_end,
       t.distance_m AS trip_distance_m, t.duration_s AS trip_duration_s,
       t.overflow OR g.altitude_m IS NOT NULL AND p.altitude_m IS NULL AS overflow
FROM warehouse_point_load p
JOIN gold_trajectories g USING (source_file, point_index)
JOIN warehouse_trip_load t USING (source_file)
