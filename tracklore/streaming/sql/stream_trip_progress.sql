-- uses: breadcrumb_clean
SELECT trip_id, count(*) AS point_count, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       arg_max(lon, point_index) AS last_lon, arg_max(lat, point_index) AS last_lat,
       coalesce(sum(step_distance_m), 0) AS distance_m
FROM breadcrumb_clean
GROUP BY trip_id
