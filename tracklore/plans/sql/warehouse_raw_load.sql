-- uses: bronze_points
SELECT latitude, longitude, altitude_feet, date_str, time_str, source_file, user_id, transport_mode, line_no,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS ingested_at
FROM bronze_points
WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND date_str IS NOT NULL AND time_str IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY source_file, date_str, time_str)
