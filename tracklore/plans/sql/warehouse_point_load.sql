-- uses: silver_traces, warehouse_trip_load
SELECT source_file, point_index::INT AS point_index, t.id AS trip_id, p.user_id,
       recorded_at AT TIME ZONE 'UTC' AS recorded_at, {lon: longitude, lat: latitude} AS location,
       try_cast(p.altitude_m AS DECIMAL(8, 2)) AS altitude_m, try_cast(p.speed_mps AS DECIMAL(6, 3)) AS speed_mps,
       (round(heading_deg, 2) % 360)::DECIMAL(5, 2) AS heading_deg, transport_mode,
       coalesce(round(p.speed_mps, 3) >= 1e3 OR abs(round(p.altitude_m, 2)) >= 1e6, false) AS overflow
FROM silver_traces p JOIN warehouse_trip_load t USING (source_file)
