WITH kept AS (
    SELECT trip_id, recorded_at, id, location.lon AS lon, location.lat AS lat
    FROM gps_traces
    WHERE abs(location.lat) <= 90 AND abs(location.lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY trip_id, recorded_at ORDER BY id) = 1
), steps AS (
    SELECT *, row_number() OVER trip - 1 AS point_index, radians(lag(lat) OVER trip) AS lat1, radians(lat) AS lat2,
           radians(lon - lag(lon) OVER trip) AS span,
           12742000 * asin(sqrt(sin((lat2 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat2) * sin(span / 2) ^ 2)) AS meters,
           meters / ((epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER trip)) / 1e6) AS speed
    FROM kept
    WINDOW trip AS (PARTITION BY trip_id ORDER BY recorded_at)
)
SELECT trip_id, recorded_at, id, lon, lat, point_index, if(speed > 150, NULL, meters) AS step_distance_m,
       if(speed > 150, NULL, speed) AS step_speed_mps,
       (degrees(atan2(sin(span) * cos(lat2), cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(span))) + 360)
           % 360 AS step_heading_deg
FROM steps
