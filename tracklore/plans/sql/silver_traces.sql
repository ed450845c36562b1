-- uses: bronze_points
WITH kept AS (
    SELECT * FROM bronze_points
    WHERE recorded_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY line_no = min(line_no) OVER (PARTITION BY source_file, recorded_at)
), steps AS (
    SELECT *, row_number() OVER track - 1 AS point_index,
           radians(lag(latitude) OVER track) AS lat1, radians(latitude) AS lat2,
           radians(longitude - lag(longitude) OVER track) AS span,
           date_diff('second', lag(recorded_at) OVER track, recorded_at) AS seconds
    FROM kept
    WINDOW track AS (PARTITION BY source_file ORDER BY recorded_at)
)
SELECT user_id, source_file, latitude, longitude, transport_mode, recorded_at,
       CASE WHEN NOT isnan(altitude_feet) THEN altitude_feet * 0.3048 END AS altitude_m, point_index,
       12742000 * asin(sqrt(sin((lat2 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat2) * sin(span / 2) ^ 2))
           AS step_distance_m,
       step_distance_m / seconds AS speed_mps,
       (degrees(atan2(sin(span) * cos(lat2), cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(span))) + 360)
           % 360 AS heading_deg
FROM steps
