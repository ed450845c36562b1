-- uses: gold_trajectories
SELECT (row_number() OVER (ORDER BY source_file, recorded_at))::INT AS row_no,
       user_id, source_file, recorded_at, latitude, longitude, speed_mps, transport_mode
FROM gold_trajectories
QUALIFY row_no <= 5
